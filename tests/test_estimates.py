"""Approximate and open-ended jobs against exact, brute-force answers."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from claimsight.operators.ledger import claim_lines
from claimsight.plans import claims, outlook
from claimsight.plans.archives import current_archives
from claimsight.plans.ingest import ingest_until_done
from claimsight.plans.registry import insurer_entity_resolution
from claimsight.session import fresh_dir
from claimsight.sources.archives import ledger_lines_of
from claimsight.sources.tables import read_table


@pytest.fixture(scope="module")
def claim_rows(spark, data_root):
    lines = claim_lines(read_table(spark, f"{data_root}/sf0.01", "ledger_lines"))
    return lines, lines.select("registration", "ANO", "TRIMESTRE", "amount", "CD_CONTA_CONTABIL").collect()


def test_distinct_filers_within_five_percent(claim_rows):
    lines, rows = claim_rows
    exact = defaultdict(set)
    for r in rows:
        exact[(r.ANO, r.TRIMESTRE)].add(r.registration)
    for r in claims.approx_distinct_filers(lines).collect():
        n = len(exact[(r.ANO, r.TRIMESTRE)])
        assert abs(r.filers - n) <= 0.05 * n


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = q * n
    ranks = [i for i, v in enumerate(values, start=1) if float(v) == estimate]
    return ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_quantiles_within_rank_error(claim_rows):
    lines, rows = claim_rows
    amounts = defaultdict(list)
    for r in rows:
        amounts[(r.ANO, r.TRIMESTRE)].append(r.amount)
    for r in claims.approx_claim_quantiles(lines).collect():
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(amounts[(r.ANO, r.TRIMESTRE)], est, q)


def test_top_filers(claim_rows):
    lines, rows = claim_rows
    counts = Counter(r.registration for r in rows)
    n = len(rows)
    top = claims.approx_top_filers(lines).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    heavy = {k for k, c in counts.items() if c > 0.01 * n}
    assert len(heavy) > 20 and {r.registration for r in top} == heavy
    assert [(-r.est_lines, r.registration) for r in top] == sorted((-r.est_lines, r.registration) for r in top)
    assert all(abs(r.est_lines - counts[r.registration]) <= 0.001 * n for r in top)


def _series(rows):
    series = defaultdict(lambda: defaultdict(float))
    for r in rows:
        series[r.registration][r.ANO * 4 + r.TRIMESTRE - 1] += float(r.amount)
    return series


def _expected(known):
    """Forecast from ``{quarter: total}``: each quarter further back weighs a tenth less."""
    weights = {t: 0.9 ** (max(known) - t) for t in known}
    return math.expm1(sum(w * math.log1p(known[t]) for t, w in weights.items()) / sum(weights.values()))


def test_forecast_follows_one_rule_for_every_history(claim_rows):
    lines, rows = claim_rows
    series = _series(rows)
    found = outlook.quarterly_claims_forecast(lines).collect()
    assert {r.registration for r in found} == set(series)
    for r in found:
        known = series[r.registration]
        assert r.ANO * 4 + r.TRIMESTRE - 1 == max(known) + 1 and r.quarters == len(known)
        assert float(r.forecast) == pytest.approx(_expected(known), rel=1e-9, abs=0.01)
        assert 0 <= r.low < r.forecast < r.high
    for r in outlook.quarterly_claims_forecast(lines.filter("ANO = 2024 and TRIMESTRE = 2")).collect():
        assert r.quarters == 1 and r.forecast == r.last_total


def test_backtest_knows_only_earlier_quarters_and_beats_the_simple_guess(claim_rows):
    lines, rows = claim_rows
    series = _series(rows)
    latest = max(max(s) for s in series.values())
    right = {(k, t): (s[t], s[t - 4], _expected({u: y for u, y in s.items() if u < t}))
             for k, s in list(series.items()) for t in list(s) if t > latest - 8 and t - 4 in s}
    found = {(r.registration, r.ANO * 4 + r.TRIMESTRE - 1): (float(r.actual), float(r.naive), r.forecast)
             for r in outlook.claims_forecast_backtest(lines).collect()}
    assert found.keys() == right.keys() and len(found) > 100
    assert all(found[k] == pytest.approx(right[k], rel=1e-6) for k in right)
    assert sum(abs(f - a) for a, _, f in found.values()) <= sum(abs(n - a) for a, n, _ in found.values())


def test_anomalies_against_own_quarters_and_peers(spark, claim_rows, data_root):
    lines, rows = claim_rows
    insurers = read_table(spark, f"{data_root}/sf0.01", "insurers")
    kinds = {int(r.REGISTRO_OPERADORA): r.Modalidade for r in insurers.collect()}
    sizes = {(k, t): math.log1p(y) for k, s in _series(rows).items() for t, y in s.items()}
    own, peers = defaultdict(list), defaultdict(list)
    for (k, t), x in sizes.items():
        own[k].append(x)
        peers[kinds.get(k, ""), t].append(x)
    usual = np.mean([np.var(own[k]) for k, _ in sizes]), np.var(list(sizes.values()))

    def z(x, group, typical):
        return (x - np.mean(group)) / math.sqrt((np.var(group) * len(group) + typical) / (len(group) + 1))

    found = outlook.filing_anomaly_scores(lines, insurers).collect()
    assert len(found) == len(sizes)
    for r in found:
        t = r.ANO * 4 + r.TRIMESTRE - 1
        x = sizes[r.registration, t]
        right = z(x, own[r.registration], usual[0]), z(x, peers[kinds.get(r.registration, ""), t], usual[1])
        assert (r.amount_z, r.peer_z) == pytest.approx(right, abs=1e-6)
        assert r.score == pytest.approx(abs(r.amount_z) + abs(r.peer_z) + 4 * r.mix_distance)


def test_anomaly_mix_distance_matches_brute_force(spark, claim_rows, data_root):
    lines, rows = claim_rows
    insurers = read_table(spark, f"{data_root}/sf0.01", "insurers")
    per = defaultdict(lambda: defaultdict(float))
    overall = defaultdict(lambda: defaultdict(float))
    for r in rows:
        per[(r.registration, r.ANO, r.TRIMESTRE)][r.CD_CONTA_CONTABIL] += float(r.amount)
        overall[r.registration][r.CD_CONTA_CONTABIL] += float(r.amount)
    for r in outlook.filing_anomaly_scores(lines, insurers).collect():
        mix = per[(r.registration, r.ANO, r.TRIMESTRE)]
        ref = overall[r.registration]
        qt, rt = sum(mix.values()), sum(ref.values())
        tv = 0.5 * sum(abs(mix.get(c, 0) / qt - ref.get(c, 0) / rt) for c in set(mix) | set(ref))
        assert r.mix_distance == pytest.approx(tv, abs=1e-9)


def test_ingest_with_stops_equals_one_pass(spark, data_root):
    archives = read_table(spark, f"{data_root}/sf0.001", "ledger_archives")
    root = fresh_dir(spark, "t_ingest")
    got = ingest_until_done(spark, archives, f"{root}/ledger", f"{root}/log", [1, 2, 3])
    want = ledger_lines_of(archives).select(*got.columns)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
    assert current_archives(archives).count() <= archives.count()


def test_entity_resolution_by_brute_force(spark):
    # Invented registry rows: 1-2 share a masked tax id, 2-3 a name, 4 stands alone.
    rows = [("10", "11.222.333/0001-81", "ALFA"), ("20", "11222333000181", "Beta "), ("30", None, " beta"),
            ("40", "99", "GAMA"), ("5", None, None)]
    df = spark.createDataFrame(rows, "REGISTRO_OPERADORA string, CNPJ string, Razao_Social string")
    got = {r.REGISTRO_OPERADORA: (r.entity, r.size) for r in insurer_entity_resolution(df).collect()}
    assert got == {"10": (10, 3), "20": (10, 3), "30": (10, 3), "40": (40, 1), "5": (5, 1)}


def test_state_shares_add_up_to_one(spark, data_root):
    lines = claim_lines(read_table(spark, f"{data_root}/sf0.01", "ledger_lines"))
    shares = claims.insurer_share_of_state(lines, read_table(spark, f"{data_root}/sf0.01", "insurers"))
    totals = defaultdict(float)
    for r in shares.collect():
        totals[r.UF] += r.share
    assert totals and all(abs(v - 1.0) < 1e-9 for v in totals.values())


def test_missing_quarters_match_gaps(spark, data_root):
    lines = claim_lines(read_table(spark, f"{data_root}/sf0.01", "ledger_lines"))
    gaps = {r.registration: r.gaps for r in claims.insurer_activity_span(lines).collect()}
    missing = Counter(r.registration for r in claims.missing_quarter_filings(lines).collect())
    assert all(missing.get(k, 0) == v for k, v in gaps.items())
    assert sum(gaps.values()) == sum(missing.values())
