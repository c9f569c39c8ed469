"""Training-run tables against a plain-Python parse and made-up files."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from roadwatch.operators import runs as rn
from tests import brute

HEADER = ",".join(f"{h:>23}" for h in ["epoch"] + rn.HISTORY_HEADERS)


def _line(epoch, m, val=1.0, nan_col=None):
    cells = [str(epoch)]
    for h in rn.HISTORY_HEADERS:
        v = m if h == "metrics/mAP50-95(B)" else (val if h.startswith("val/") else 0.5)
        cells.append("nan" if h == nan_col else str(v))
    return ",".join(f"{c:>23}" for c in cells)


@pytest.fixture()
def made_up_runs(spark):
    # Made-up run files: a resumed run with a repeated epoch line, an early-stopped
    # run with a nan cell, and a run without a history.
    a = "\n".join([HEADER, _line(1, 0.2, 3.0), _line(2, 0.4, 2.0), _line(2, 0.4, 2.0), _line(3, 0.4, 2.5)])
    b = "\r\n".join([HEADER, _line(1, 0.1), _line(2, 5e-05, nan_col="val/cls_om")])
    args_a = "model: m.pt\nepochs: 3\npatience: 5\nbatch: 16\nlr0: 0.01\nbatch: 8\n"
    args_b = "model: big.pt\nepochs: 50\npatience: x\nname: b\n"
    rows = [("ra", "runs/detect/ra/results.csv", a), ("ra", "runs/detect/ra/args.yaml", args_a),
            ("rb", "runs/detect/rb/results.csv", b), ("rb", "runs/detect/rb/args.yaml", args_b),
            ("rc", "runs/detect/rc/args.yaml", "model: m.pt\nepochs: 10\n")]
    return spark.createDataFrame(rows, "run string, path string, content string")


def test_history_and_settings(made_up_runs):
    t = {(r.run, r.epoch): r for r in rn.training_runs(made_up_runs).collect()}
    assert sorted(t) == [("ra", 1), ("ra", 2), ("ra", 3), ("rb", 1), ("rb", 2)]
    assert t[("rb", 2)].map50_95 == pytest.approx(5e-05) and t[("rb", 2)].val_cls_om is None
    assert t[("ra", 1)].settings["batch"] == "8"


def test_best_epoch_ties_to_earliest_and_checks(made_up_runs):
    h = rn.history(made_up_runs)
    best = {r.run: (r.epoch, r.map50_95, r.last_epoch) for r in rn.best_epoch(h).collect()}
    assert best == {"ra": (2, 0.4, 3), "rb": (1, 0.1, 2)}
    e = rn.settings_entries(made_up_runs)
    early = {r.run: (r.epochs_set, r.patience, r.last_epoch, r.missing) for r in rn.early_stopped_runs(h, e).collect()}
    assert early == {"rb": (50, None, 2, 48)}
    nan = [(r.run, r.epoch, r.columns) for r in rn.nan_epochs(made_up_runs).collect()]
    assert nan == [("rb", 2, ["val/cls_om"])]
    over = {r.run: (r.best_val_epoch, r.last_epoch, r.rising) for r in rn.overfit_check(h).collect()}
    assert over["ra"] == (2, 3, True)
    diff = {r.key: (r.runs, r.distinct_values) for r in rn.settings_diff(made_up_runs).collect()}
    assert diff["model"] == (3, 2) and diff["name"] == (1, 1) and "epochs" in diff


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_plain_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    files = pq.read_table(f"{root}/run_files.parquet").to_pylist()
    want = brute.history([(f["run"], f["path"], f["content"]) for f in files])
    got = rn.history(spark.read.parquet(f"{root}/run_files.parquet")).collect()
    assert {(r.run, r.epoch) for r in got} == set(want)
    for r in got:
        for col, v in want[(r.run, r.epoch)].items():
            g = r[col]
            assert (g is None and v is None) or math.isclose(g, v), (r.run, r.epoch, col)
