"""The two moments paths (SQL aggregate and Arrow-batch products) agree with NumPy."""

import numpy as np
import pandas as pd

from regressa.functions import moments as M


def test_narrow_and_wide_paths_agree(spark):
    rng = np.random.default_rng(12)
    k = 6
    x = rng.standard_normal((3000, k)) * np.arange(1, k + 1) + 1e4
    pdf = pd.DataFrame(x, columns=[f"v{i}" for i in range(k)]).assign(g=rng.integers(0, 3, 3000))
    df = spark.createDataFrame(pdf).repartition(5)
    names = [f"v{i}" for i in range(k)]
    narrow = M._narrow(df, names, "g")
    wide = M._wide(df, names, "g")
    for gv, part in pdf.groupby("g"):
        xs = part[names].to_numpy()
        xc = xs - xs.mean(0)
        for got in (narrow[gv], wide[gv]):
            assert got.n == len(part)
            assert np.allclose(got.mean, xs.mean(0), rtol=1e-12)
            assert np.allclose(got.cross, xc.T @ xc, rtol=1e-8, atol=1e-6)
    total = narrow[0].merge(narrow[1]).merge(narrow[2])
    back = total.minus(narrow[2])
    ref = narrow[0].merge(narrow[1])
    assert back.n == ref.n and np.allclose(back.cross, ref.cross, rtol=1e-8)
