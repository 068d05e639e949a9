import pytest

from quarry.operators import metrics as M
from quarry.plans import tickets as t
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("query,sql", [
    (t.binary_metrics, t.BINARY_METRICS_SQL), (t.roc_auc, t.ROC_AUC_SQL),
    (t.confusion_matrix, t.CONFUSION_MATRIX_SQL), (t.class_report, t.CLASS_REPORT_SQL)])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rule_metrics_match_sql(spark, data_root, folder, query, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(query(spark, d), sql, d)


def test_metrics_worked_example(spark):
    rows = [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 5
    df = spark.createDataFrame(rows, "y int, p int")
    m = M.binary_metrics(df, "y", "p").first()
    assert (m.tp, m.fp, m.fn, m.tn) == (2, 1, 2, 5)
    assert round(m.precision, 4) == 0.6667 and m.recall == 0.5
    assert round(m.f1, 4) == 0.5714 and round(m.f5, 4) == 0.5049
    assert round(M.roc_auc(df.selectExpr("y", "cast(p as double) s"), "y", "s"), 4) == 0.6667


def test_ticket_models_beat_bounds(spark, data_root):
    d = f"{data_root}/sf0.1"
    for fn, col in ((t.fit_logistic, "probability"), (t.fit_linear_svm, "margin")):
        pred = fn(spark, d)
        assert M.roc_auc(pred, "label", col) >= 0.80
        acc = pred.selectExpr("avg(cast(prediction = label as double))").first()[0]
        major = pred.selectExpr("greatest(avg(label), 1 - avg(label))").first()[0]
        assert acc >= major


def test_tree_rules_laws(spark, sf001):
    rules = t.tree_rules(spark, sf001).collect()
    train, _ = t.ticket_data(spark, sf001)
    assert sum(r.rows for r in rules) == train.count()
    assert all(r.rows >= 3 for r in rules)
    assert all(r.prediction == (1 if r.positives / r.rows >= 0.5 else 0) for r in rules)


def test_explanations_shapes(spark, sf001):
    grid = t.decision_grid(spark, sf001)
    assert grid.count() == 31 * 71
    ens = t.ensemble_correlation(spark, sf001).collect()
    assert len(ens) == 100 and all(r.corr == pytest.approx(1.0) for r in ens if r.tree_i == r.tree_j)
    hist = t.training_history(spark, sf001)
    assert hist.count() > 0


def test_penalties_report_laws(spark, sf001):
    rows = t.compare_penalties(spark, sf001).collect()
    assert {r.penalty for r in rows} == {"l2", "l1", "elasticnet"}
    for penalty in ("l2", "l1", "elasticnet"):
        own = [r for r in rows if r.penalty == penalty]
        assert sum(r.recall * r.support for r in own) / sum(r.support for r in own) == pytest.approx(own[0].accuracy)
        assert all(r.f1 == pytest.approx(2 * r.precision * r.recall / (r.precision + r.recall)) for r in own if r.f1)


def test_lines_at_risk(spark, odd):
    from quarry.plans.risk import rank_lines_at_risk
    found = sorted(rank_lines_at_risk(spark, odd).collect(), key=lambda r: r.risk_rank)
    assert [r.risk_rank for r in found] == list(range(1, len(found) + 1))
    assert found == sorted(found, key=lambda r: (-r.probability, r.lineid))
    seen = {}
    for r in t.metric_rows(spark, odd, "lineid").where("label IS NULL AND lineid IS NOT NULL").collect():
        seen.setdefault(r.lineid.strip().upper(), []).append(r.loaded_at)
    assert {r.lineid: (r.loaded_at, r.reports) for r in found} == {k: (max(v), len(v)) for k, v in seen.items()}


def test_fitted_models_are_kept(spark, sf0001, tmp_path):
    from quarry.operators.models import load_pipeline, positive_probability
    path = str(tmp_path / "logistic")
    fitted = t.fit_logistic(spark, sf0001, path)
    again = load_pipeline(path).transform(t.ticket_data(spark, sf0001)[1]).select(positive_probability().alias("p"))
    assert sorted(r.probability for r in fitted.collect()) == pytest.approx(sorted(r.p for r in again.collect()))
    path = str(tmp_path / "tree")
    best = [r for r in t.grid_search(spark, sf0001, model_path=path).collect() if r.best]
    tree = load_pipeline(path).stages[-1]
    assert [(r.max_depth, r.min_leaf) for r in best] == [(tree.getMaxDepth(), tree.getMinInstancesPerNode())]


def test_grouped_auc_equals_that_of_each_group(spark):
    rows = [(g, (k * 7 + g) % 3 % 2, float(k * k % (11 + g))) for g in range(3) for k in range(40)] + [(3, 1, 0.5)]
    df = spark.createDataFrame(rows, "g int, y int, s double")
    found = {r.g: r.auc for r in M.grouped_roc_auc(df, "g", "y", "s").collect()}
    assert found == {g: pytest.approx(M.roc_auc(df.where(f"g = {g}"), "y", "s")) for g in range(3)} | {3: None}


def test_counted_rows_have_the_auc_of_single_ones(spark):
    rows = [(k % 2, k * k * 7 % 13 % 3, float(k * k % 11)) for k in range(200)]
    single = spark.createDataFrame(rows, "g int, y int, s double")
    counted = single.groupBy("g", "y", "s").count()
    assert sorted(M.grouped_roc_auc(counted, "g", "y", "s", "count").collect()) == sorted(M.grouped_roc_auc(single, "g", "y", "s").collect())


def test_places_by_hash_go_on_from_part_to_part(spark):
    rows = [(c, (k * 2654435761 + c * 97) % 2**32 // 2**24 * 2**24, k) for c in range(3) for k in range(1, 301)]  # some hashes are equal
    found = t._by_hash(spark.createDataFrame(rows, "copy int, hash long, position long"), 300, most=40).collect()
    places = {c: [r.position for r in sorted(found, key=lambda r: r.place) if r.copy == c] for c in range(3)}
    assert places == {c: [p for _, _, p in sorted(r for r in rows if r[0] == c)] for c in range(3)}
    assert sorted(r.place for r in found) == sorted([*range(1, 301)] * 3)


def test_large_training_data_is_spread_over_more_partitions(spark):
    rows = spark.range(0, 1_000, 1, 2)
    assert t.spread(rows, 100).rdd.getNumPartitions() == 10 and t.spread(rows, 100).count() == 1_000
    assert t.spread(rows, 500).rdd.getNumPartitions() == 2


def test_forest_queries_keep_their_bounds(spark, data_root):
    d = f"{data_root}/sf0.1"
    forest, bagging = t.fit_forest(spark, d), t.fit_bagging(spark, d)
    assert M.roc_auc(forest, "label", "probability") >= 0.80 and M.roc_auc(bagging, "label", "probability") >= 0.72
    assert {round(r.probability * 10, 6) for r in bagging.collect()} <= set(range(11))
    drops = {r.feature: r.mean_drop for r in t.permutation_importance(spark, d).collect()}
    assert min(drops["latencyaverage"], drops["rssi"]) > max(drops["throughputactiveaverage"], 0.02)


def test_reports_are_explained_without_a_group_for_each(spark, sf001, capsys):
    found = t.local_surrogate(spark, sf001)
    found.explain()
    assert "FlatMapGroups" not in capsys.readouterr().out
    rows = found.collect()
    assert len(rows) == t.ticket_data(spark, sf001)[1].count()
    # Latency makes tickets likelier, and a strong signal makes them rarer.
    assert sum(r.w_latencyaverage for r in rows) > 0 > sum(r.w_rssi for r in rows)
