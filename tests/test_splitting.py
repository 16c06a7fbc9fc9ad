import numpy as np

from clickloom.models.splitting import Splitter


def test_sparse_binary_feature_histograms_scan_only_nonzero_rows(monkeypatch):
    rng = np.random.default_rng(0)
    n_flags = 40
    n_rows = 3000
    splitter = Splitter(
        "gini", 3, 5, [np.array([np.inf]), *[np.array([0.5, np.inf])] * n_flags]
    )
    rows = np.zeros(n_rows, splitter.row_type)
    node_ids = rng.integers(4, size=n_rows)
    rows["label"], rows["dense"] = (
        rng.integers(3, size=n_rows),
        np.eye(n_flags)[rng.integers(n_flags, size=n_rows)],
    )
    rows["dense"][:, 0] ^= 1
    input_sizes, bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda x, **kwargs: input_sizes.append(len(x)) or bincount(x, **kwargs),
    )
    histograms = splitter.histograms(rows, node_ids, 5)
    for codes, (bins, sums) in zip(
        [rows["indicator"], *rows["dense"].T], histograms, strict=True
    ):
        expected = np.zeros((10, 3))
        np.add.at(
            expected,
            (node_ids * (1 + codes.max()) + codes, rows["label"].astype(int)),
            1,
        )
        assert np.array_equal(bins, np.flatnonzero(expected.any(1))) and np.array_equal(
            sums, expected[bins]
        )
    assert sum(input_sizes) <= 3 * n_rows
