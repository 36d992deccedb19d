"""The item history against a brute-force version, for deliveries in any order."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest

from acerto.plans.history import DeliveryHistory

SCHEMA = "chave string, cpfcnpj string, vencimento date, valor decimal(18,2), status_titulo string, tipo_parcela string, outcome string, reasons array<string>"


def delivered(spark, items, *more):
    rows = [(k, "1", None, None, status, None, "kept", []) for k, status in items.items()]
    return spark.createDataFrame([*rows, *more], SCHEMA)


def versions_by_hand(deliveries):
    out = []
    for key in sorted({k for items in deliveries.values() for k in items}):
        states = [(n, date, deliveries[date].get(key, "absent")) for n, date in enumerate(sorted(deliveries))]
        runs = [list(g) for _, g in groupby(states, key=lambda s: s[2])]
        for n, run in enumerate(runs):
            if run[0][2] != "absent":
                before = [r for r in runs[:n] if r[0][2] != "absent"]
                event = "novo" if not before else "alterado" if before[-1] is runs[n - 1] else "voltou"
                out.append((key, run[0][1], run[-1][1], event, run[0][2]))
    return out


def test_order_and_repetition_of_deliveries_do_not_matter(spark, work_dir):
    r = random.Random(6)
    days = [dt.date(2026, 11, d) for d in (3, 4, 9, 10, 20)]
    final = {d: {k: r.choice(["ABERTO", "BAIXADO", None]) for k in "abcdefghij" if r.random() < 0.7} for d in days}
    stale = {k: "OLD" for k in "abcxyz"}
    history = DeliveryHistory(spark, work_dir)
    for day, items in [(days[3], final[days[3]]), (days[0], stale), (days[4], final[days[4]]), (days[1], final[days[1]]),
                       (days[2], stale), (days[0], final[days[0]]), (days[2], final[days[2]]), (days[2], final[days[2]])]:
        history.extend(delivered(spark, items), day)
    found = sorted((v.chave, v.de, v.ate, v.evento, v.status_titulo) for v in history.events().collect())
    assert found == versions_by_hand(final) and {e for *_, e, _ in found} == {"novo", "alterado", "voltou"}
    now, then = final[days[4]], final[days[3]]
    shared = now.keys() & then.keys()
    assert tuple(history.compare().first()) == (len(now), len(then), len(shared), len(now.keys() - then.keys()),
                                                len(then.keys() - now.keys()), sum(now[k] != then[k] for k in shared))


def test_strict_history_refuses_bad_deliveries(spark, work_dir):
    history, day = DeliveryHistory(spark, work_dir), dt.date(2026, 11, 3)
    with pytest.raises(RuntimeError, match="no valid row"):
        history.extend(delivered(spark, {}), day, strict=True)
    assert history.versions() is None
    history.extend(delivered(spark, {"a": "ABERTO"}), day, strict=True)
    twice = ("a", "1", None, None, "BAIXADO", None, "duplicate", [])
    with pytest.raises(RuntimeError, match="1 rows repeat an item key"):
        history.extend(delivered(spark, {"a": "BAIXADO"}, twice), day, strict=True)
    assert [v.status_titulo for v in history.versions().collect()] == ["ABERTO"]
    history.extend(delivered(spark, {}), day + dt.timedelta(1))
    assert tuple(history.compare().first()) == (0, 1, 0, 0, 1, 0)
