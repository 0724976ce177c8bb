"""Personal data in texts, found by patterns and confirmed by weighed votes.

Patterns propose spans: e-mail addresses, IP addresses, payment cards and phone numbers. Those that also pass
their exact check (digits, ranges, checksum) always count. The rest are near misses and looser
spellings. Labellers vote on every proposal: its format, lists of known prefixes and endings, the words
before it, and its shape. Expectation-maximisation estimates their reliabilities from all proposals,
and the posterior labels train the span classifier that decides on the rest.

Everything runs as column expressions. A pattern splits the text, so the pieces between matches give
positions and context, and no text is scanned once for each match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regressa.llm.shared import fit_logistic, text_of, write_table
from regressa.llm.weak_labels import ABSTAIN, fit_votes
from regressa.session import read_table

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "[A-Za-z0-9._%+-]"
#: (name, kind, a character or pattern that any match needs, pattern). Quantifiers are possessive where giving back
#: characters can't lead to a match, so long runs take linear time. The first four are the exact forms, the others looser ones.
PATTERNS = [
    ("phone", "phone", "[+][0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ("card", "card", "[0-9]", r"[0-9](?:[\x20-]?[0-9]){13,}+"),
    ("ip", "ip", "[0-9][.]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("email", "email", "@", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("local_phone", "phone", "[0-9][\x20.-][0-9]", r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])"),
    ("spelled_email", "email", "(?i)[(\\[]at[)\\]]", r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[a-z0-9-]++(?:\x20?(?:[(\[]dot[)\]]|\.)\x20?[a-z0-9-]++)++"),
]
EXACT = 4
CONTEXT = 40
#: Words before a span that speak for each kind, and words that speak for some other number.
CUES = {"email": "mail|contact|write|kontakt|correo|courriel", "ip": r"\bip\b|host|server|address|adresse",
        "card": "card|visa|master|karte|carte|tarjeta|credit|payment", "phone": "phone|tel|call|fax|mobile|handy|telefon|llam"}
OTHER_NUMBERS = r"version|release|order|isbn|invoice|serial|article|\bno\.?\s*$|#\s*$"
#: Common top-level domains, and calling codes of countries.
ENDINGS = "com|org|net|edu|gov|io|info|biz|example|de|fr|es|uk|it|nl|ch|at|eu|us|ca|au|jp|in|br|mx"
CALLING_CODES = "1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-69][0-9]|3[578][0-9]|42[0-9]|5[09][0-9]|6[7-9][0-9]|85[0-9]|88[0-9]|9[679][0-9]"
ACCEPT = 0.9


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, with its own digits added; the sum ends in 0."""
    size = F.length(digits)
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, size - k, F.lit(1)).cast("int")
        return total + F.when(k % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), add) % 10 == 0


def exact(pattern: str, found: Column) -> Column:
    """Whether a match of one of the exact forms passes its check."""
    digits = _digits(found)
    if pattern == "ip":
        return F.forall(F.split(found, "[.]"), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    if pattern == "card":
        return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)
    if pattern == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(pattern == "email")


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, 0).otherwise(ABSTAIN)


def span_votes(pattern: str, kind: str, found: Column, context: Column) -> dict[str, Column]:
    """Votes on a match and up to ``CONTEXT`` characters before it: 1 personal data, 0 not, -1 none."""
    digits, never = _digits(found), F.lit(False)
    known, shape = {
        "email": (_vote(F.lower(found).rlike(rf"(?:{ENDINGS})$"), F.lower(found).rlike(r"\.(?:png|jpg|js|css|html?)$")), _vote(found.rlike("^[^@]*[A-Za-z]"), found.rlike("^[^A-Za-z@]*@"))),
        "ip": (_vote(never, found.rlike(r"^(?:0+|127|255)\.")), _vote(~found.rlike(r"(?:^|\.)0[0-9]"), found.rlike(r"(?:^|\.)0[0-9]"))),
        "card": (_vote(digits.rlike("^(?:4|5[1-5]|2[2-7]|3[4-7]|6)"), ~digits.rlike("^[2-6]")), _vote(F.length(digits).isin(15, 16), F.length(digits) > 19)),
        "phone": (_vote(found.rlike(rf"^\+(?:{CALLING_CODES})"), found.rlike("^[+(]?[01]{2}")), _vote(F.length(digits).between(10, 13), ~F.length(digits).between(7, 15))),
    }[kind]
    before = F.lower(context)
    return {"vote_format": _vote(exact(pattern, found), ~exact(pattern, found)) if pattern in KINDS else F.lit(ABSTAIN),
            "vote_known": known, "vote_shape": shape, "vote_context": _vote(before.rlike(CUES[kind]), before.rlike(OTHER_NUMBERS))}


VOTES = ["vote_format", "vote_known", "vote_shape", "vote_context"]


def _split_text(text: Column, pattern: tuple) -> tuple[Column, Column]:
    """Pieces of the text between matches, and the matches; null where the text can't hold any."""
    _, _, needs, regex = pattern
    some = text.contains(needs) if needs == "@" else text.rlike(needs)
    return F.when(some, F.split(text, regex, -1)), F.when(some, F.regexp_extract_all(text, F.lit(regex), F.lit(0)))


@dataclass
class SpanClassifier:
    """Linear scores: a weight for each pattern, and for each outcome of each vote."""

    weights: dict[tuple, float]
    bias: float

    def accepts(self, pattern: str, votes: dict[str, Column]) -> Column:
        total = F.lit(self.bias + self.weights.get(("pattern", pattern), 0.0))
        for name, vote in votes.items():
            total = total + reduce(lambda c, v: c.when(vote == v, self.weights.get((name, v), 0.0)), (1, 0), F).otherwise(self.weights.get((name, ABSTAIN), 0.0))
        return total >= float(np.log(ACCEPT / (1 - ACCEPT)))


def fit_classifier(proposals: DataFrame) -> SpanClassifier:
    """Reliabilities of the votes from all proposals, then the classifier from their posterior labels.

    Proposals differ only in pattern and votes here, so their counted combinations are the training table.
    """
    model = fit_votes(proposals, VOTES)
    rows = proposals.groupBy("pattern", *VOTES).agg(F.count("*").alias("n")).withColumn("label", model.posterior()).collect()
    names = [("pattern", p[0]) for p in PATTERNS] + [(v, k) for v in VOTES for k in (1, 0, ABSTAIN)]
    if not rows:
        return SpanClassifier({}, -30.0)
    x = np.array([[float(r[name] == value) for name, value in names] for r in rows])
    coef, bias = fit_logistic(x, np.array([r["label"] for r in rows]), np.array([r["n"] for r in rows], float), steps=1500)
    return SpanClassifier(dict(zip(names, coef.tolist())), bias)


def proposed_spans(docs: DataFrame) -> DataFrame:
    """One row for each proposal of each document, and one with null ``pattern`` for a document without any.

    ``row`` numbers the rows of ``docs``; ``start`` and ``end`` count code points.
    """
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_of().alias("text"))
    columns = {}
    for pattern in PATTERNS:
        columns[f"{pattern[0]}_pieces"], columns[f"{pattern[0]}_found"] = _split_text(F.col("text"), pattern)
    split = texts.select("doc_id", "row", *[c.alias(n) for n, c in columns.items()])
    kind_of = {name: kind for name, kind, *_ in PATTERNS}

    def listed(name: str) -> Column:
        pairs = F.arrays_zip(F.transform(f"{name}_pieces", lambda p: F.struct(F.length(p).alias("size"), F.right(p, F.lit(CONTEXT)).alias("context"))).alias("piece"),
                             F.col(f"{name}_found").alias("found"))
        spans = F.transform(pairs, lambda z: F.struct(F.lit(name).alias("pattern"), z["piece"]["size"].alias("before"), z["piece"]["context"].alias("context"), z["found"].alias("found")))
        return F.coalesce(F.filter(spans, lambda s: s["found"].isNotNull()), F.array().cast("array<struct<pattern:string,before:int,context:string,found:string>>"))

    spans = (split.select("doc_id", "row", F.posexplode_outer(F.concat(*[listed(p[0]) for p in PATTERNS])).alias("place", "span"))
             .select("doc_id", "row", "place", "span.*"))
    per_pattern = {vote: reduce(lambda c, p: c.when(F.col("pattern") == p[0], span_votes(p[0], p[1], F.col("found"), F.col("context"))[vote]), PATTERNS, F) for vote in VOTES}
    written = write_table(spans.withColumns(per_pattern), "personal_data")
    earlier = Window.partitionBy("row", "pattern").orderBy("place")
    end = F.sum(F.col("before") + F.length("found")).over(earlier)
    kind = reduce(lambda c, p: c.when(F.col("pattern") == p, kind_of[p]), kind_of, F)
    return written.withColumns({"end": end.cast("long"), "kind": kind}).withColumn("start", F.col("end") - F.length("found"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, exact ``spans`` of each kind counted and digested, and all spans of every row of ``docs``.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the exact spans. ``base_sha256`` digests them as
    ``kind:start:end``, and ``spans`` lists them with those that the classifier adds. Added spans don't
    overlap exact ones. Null and empty texts have none. Repeated rows and rows without an id are treated
    like any other; an empty table gives an empty result.
    """
    spans = write_table(proposed_spans(docs), "personal_spans")
    classifier = fit_classifier(spans.where("pattern is not null"))
    votes = {v: F.col(v) for v in VOTES}
    accepted = reduce(lambda c, p: c.when(F.col("pattern") == p[0], classifier.accepts(p[0], votes)), PATTERNS, F)
    base = F.coalesce(F.col("pattern").isin(KINDS) & (F.col("vote_format") == 1), F.lit(False))
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    marked = (spans.withColumn("base", base)
              .withColumn("taken", F.coalesce(F.max(F.when(F.col("base"), F.col("end"))).over(before) > F.col("start"), F.lit(False))
                          | F.coalesce(F.min(F.when(F.col("base"), F.col("start"))).over(after) < F.col("end"), F.lit(False)))
              .withColumn("added", ~F.col("base") & ~F.col("taken") & F.coalesce(accepted, F.lit(False))))
    rank = reduce(lambda c, k: c.when(F.col("kind") == KINDS[k], k), range(len(KINDS)), F)
    span = F.struct("start", rank.alias("rank"), "end", "kind")
    joined = lambda c: F.array_join(F.transform(F.array_sort(c), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return (marked.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), *[F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS],
        F.collect_list(F.when(F.col("base"), span)).alias("exact"), F.collect_list(F.when(F.col("base") | F.col("added"), span)).alias("every"))
        .select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2(joined("exact"), 256).alias("base_sha256"), joined("every").alias("spans")))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as in ``<EMAIL>``; ``n_chars``, if there, follows.

    Patterns are replaced one after the other. E-mail addresses come first, as they may hold numbers that
    look like other kinds, and exact forms come before looser ones. Null texts stay null. Repeated rows are
    treated alike, and an empty table gives an empty result.
    """
    classifier = fit_classifier(write_table(proposed_spans(docs), "personal_spans").where("pattern is not null"))
    text = F.col("text")
    out = docs
    for pattern in sorted(PATTERNS, key=lambda p: p[0] != "email"):
        name, kind = pattern[:2]
        pieces, found = _split_text(text, pattern)

        def replaced(pair: Column) -> Column:
            piece, match = pair["pieces"], pair["found"]
            votes = span_votes(name, kind, match, F.right(piece, F.lit(CONTEXT)))
            personal = classifier.accepts(name, votes) | (exact(name, match) if name in KINDS else F.lit(False))
            return F.concat(piece, F.when(match.isNull(), "").when(personal, f"<{kind.upper()}>").otherwise(match))

        zipped = F.arrays_zip(pieces.alias("pieces"), found.alias("found"))
        out = out.withColumn("text", F.coalesce(F.array_join(F.transform(zipped, replaced), ""), text))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, data_dir, "documents"))
