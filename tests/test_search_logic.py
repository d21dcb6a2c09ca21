"""Search bookkeeping with a stand-in scorer: startup draws, reruns, numbering and stopping."""

from __future__ import annotations

import math

from starhold.operators import tuning
from starhold.operators.tuning import SearchState, Space, Trial, best_of, run_searches


class _Setup:
    k = 2


def _fake_cv(setup, params, **_):
    # Stand-in score for the test: a smooth bump at C = 10, gamma = 0.03, per fold.
    out = []
    for c, g in params:
        s = 1.0 / (1.0 + abs(math.log(c / 10)) + abs(math.log(g / 0.03)))
        n = 1000
        out.append([(int(s * n), n), (int(s * n), n)])
    return out


def test_fresh_search_runs_planned_trials(monkeypatch):
    monkeypatch.setattr(tuning, "cross_validate", _fake_cv)
    rounds = []
    st = SearchState(Space(0.1, 100.0, 0.001, 1.0, 42), 20, {})
    run_searches(_Setup(), [st], on_round=lambda batch: rounds.append(len(batch)))
    assert sorted(st.trials) == list(range(20))
    assert rounds[0] == 10 and all(r == 1 for r in rounds[1:])
    assert all(t.state == "COMPLETE" and len(t.fold_accuracy) == 2 for t in st.trials.values())
    best = best_of(list(st.trials.values()))
    assert best.mean_accuracy == max(t.mean_accuracy for t in st.trials.values())


def test_resume_reruns_running_and_continues_numbering(monkeypatch):
    monkeypatch.setattr(tuning, "cross_validate", _fake_cv)
    space = Space(0.1, 100.0, 0.001, 1.0, 42)
    history = {
        0: Trial(0, 1.0, 0.01, [0.5, 0.5], 0.5, "COMPLETE"),
        1: Trial(1, 2.0, 0.02, None, None, "FAIL"),
        2: Trial(2, 3.0, 0.03, None, None, "RUNNING"),
    }
    st = SearchState(space, 6, history)
    run_searches(_Setup(), [st])
    assert sorted(st.trials) == [0, 1, 2, 3, 4, 5]
    assert st.trials[0].mean_accuracy == 0.5 and not st.trials[0].resumed
    assert st.trials[1].state == "FAIL" and not st.trials[1].resumed
    assert st.trials[2].state == "COMPLETE" and st.trials[2].resumed and (st.trials[2].C, st.trials[2].gamma) == (3.0, 0.03)
    assert all(st.trials[i].resumed for i in (3, 4, 5))
    assert sum(1 for t in st.trials.values() if t.state in ("COMPLETE", "FAIL")) == 6
