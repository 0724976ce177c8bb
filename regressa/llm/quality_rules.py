"""Quality rules as voters: each rule says good, says poor or abstains, and the votes are weighed.

A text fails outright if it has under ten words or if over a fifth of its words lie in repeated
five-word windows. For the others no single rule decides. Expectation-maximisation over the votes
of all documents estimates how reliable each rule is, and a document stays if it is more likely
good than poor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regressa.llm.shared import document_bytes, write_table
from regressa.llm.text_measures import with_measures
from regressa.llm.weak_labels import ABSTAIN, fit_votes
from regressa.session import read_table


def rule_votes() -> dict[str, Column]:
    """Votes from the text measures: 0 poor, 1 good, -1 none.

    A rule that looks for one defect says nothing about texts without it; only ordinary length and
    variety together speak for a text. Several rules see each defect, which shows who is reliable.
    """
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    upper = F.when(F.col("n_upper") + F.col("n_lower") > 0, F.col("n_upper") / (F.col("n_upper") + F.col("n_lower")))
    poor = {
        "vote_length": F.col("n_words") < 10,
        "vote_repeats": share("n_repeat_words", "n_words") > 0.15,
        "vote_variety": share("n_distinct", "n_words") < 0.25,
        "vote_lines": (F.col("n_dup_lines") >= 3) & (share("n_dup_lines", "n_lines") > 0.3),
        "vote_symbols": share("n_symbols", "n_words") > 0.15,
        "vote_density": share("n_symbols", "word_chars") > 0.05,
        "vote_word_length": ~share("word_chars", "n_words").between(2, 15),
        "vote_case": upper > 0.5,
    }
    plain = (F.col("n_words") >= 30) & (share("n_distinct", "n_words") >= 0.3) & (share("n_symbols", "n_words") <= 0.02)
    return {**{name: F.when(found, F.lit(0)).otherwise(F.lit(ABSTAIN)) for name, found in poor.items()},
            "vote_plain": F.when(plain, F.lit(1)).otherwise(F.lit(ABSTAIN))}


def quality_rules(docs: DataFrame) -> DataFrame:
    """Measures, votes, posterior quality and verdict of each row of ``docs``.

    Only ``doc_id`` and ``text`` are read. Null and empty texts have no words and fail outright.
    Repeated rows and rows without an id are judged like any other; an empty table gives an empty result.
    """
    votes = rule_votes()
    measured = write_table(with_measures(document_bytes(docs)).withColumns(votes), "quality_rules")
    model = fit_votes(measured, list(votes))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("quality", model.posterior())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the voting rules on every document."""
    return quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
