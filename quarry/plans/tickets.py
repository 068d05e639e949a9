"""Ticket and station models on the in-home Wi-Fi reports.

Ticket data: reports with the 7-day ticket label and the three metrics
present; training rows loaded before 2024-04-01, test rows after. Station
data: reports whose station type (trimmed, lower-cased) is ax, ac, n or g.
Forests are grown on rows counted by bins, and all other models are MLlib
estimators; features are scaled with training statistics only.
"""

from __future__ import annotations

import datetime as dt
import logging
import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_hash, seeded_uniform
from quarry.operators import metrics as M
from quarry.operators.bagged_trees import Forest, binned, fit_forest as grow_forest
from quarry.operators.models import (c_to_reg, margin, positive_probability, save_pipeline,
                                     scaled_pipeline, tree_leaf_rules)
from quarry.operators.position import with_position
from quarry.operators.relational import union_all
from quarry.session import checkpoint, new_area
from quarry.sources.raw import read_raw

log = logging.getLogger(__name__)

CUTOFF = dt.datetime(2024, 4, 1)
FEATURES = ["latencyaverage", "rssi", "throughputactiveaverage"]
STATION_FEATURES = ["latencyaverage", "rssi", "log_throughput"]
STATIONS = ["ax", "ac", "n", "g"]
#: The part of the L1 norm in each penalty; the rest is the squared L2 norm.
PENALTIES = {"l2": 0.0, "l1": 1.0, "elasticnet": 0.1}
SEED = 42
ID = ["deviceid", "mac", "loaded_at"]


# ------------------------------------------------------------------ data

def metric_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Reports with all three metrics; ``label`` is NULL while it isn't known whether a ticket followed."""
    return read_raw(spark, data_dir, "device_raw").dropna(subset=FEATURES).select(
        *ID, *columns, *[F.col(c).cast("double").alias(c) for c in FEATURES], F.col("ticket_7d").cast("int").alias("label"))


def ticket_data(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    df = metric_rows(spark, data_dir).where("label IS NOT NULL")
    train = df.where(F.col("loaded_at") < F.lit(CUTOFF))
    test = df.where(F.col("loaded_at") >= F.lit(CUTOFF))
    return train, test


def station_data(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = read_raw(spark, data_dir, "device_raw")
    st = F.lower(F.trim(F.col("stationtype")))
    rows = raw.where(st.isin(*STATIONS) & F.col("latencyaverage").isNotNull() & F.col("rssi").isNotNull()
                     & F.col("throughputactiveaverage").isNotNull() & (F.col("throughputactiveaverage") > 0))
    index = F.create_map(*[x for i, s in enumerate(STATIONS) for x in (F.lit(s), F.lit(float(i)))])
    df = rows.select(*ID, F.col("latencyaverage").cast("double"), F.col("rssi").cast("double"),
                     F.log(F.col("throughputactiveaverage").cast("double")).alias("log_throughput"),
                     st.alias("actual"), index[st].alias("label"))
    train = df.where(F.col("loaded_at") < F.lit(CUTOFF))
    test = df.where(F.col("loaded_at") >= F.lit(CUTOFF))
    return train, test


def _prob_out(pred: DataFrame, threshold: float = 0.5, p: Column | None = None) -> DataFrame:
    p = positive_probability() if p is None else p
    return pred.select(*ID, "label", p.alias("probability"),
                       F.when(p >= threshold, 1).otherwise(0).alias("prediction"))


def _margin_out(pred: DataFrame) -> DataFrame:
    m = margin()
    return pred.select(*ID, "label", m.alias("margin"), F.when(m > 0, 1).otherwise(0).alias("prediction"))


# ---------------------------------------------------------------- fitting

def keep_model(spark: SparkSession, model, name: str, path: str | None = None):
    """Save a fitted pipeline at ``path``, or in a new folder of the shared storage, and log where. Returns it."""
    path = path or new_area(spark, name)
    save_pipeline(model, path)
    log.info("kept model %s at %s", name, path)
    return model


def fit_logistic_model(train: DataFrame, c: float = 1.0, cols=FEATURES):
    lr = LogisticRegression(labelCol="label", regParam=c_to_reg(c, train.count()), elasticNetParam=0.0,
                            standardization=False, maxIter=200, tol=1e-9)
    return scaled_pipeline(cols, lr).fit(train)


def forest_model(train: DataFrame, trees: int = 100, seed: int = SEED, levels: int = 10, tried: int = 2) -> Forest:
    """Trees on bootstrap samples; each node tries two random ones of the three features."""
    draw = seeded_uniform(seed, F.concat_ws("|", *[F.col(c).cast("string") for c in [*ID, *FEATURES]]))
    return grow_forest(train, FEATURES, draw, trees, levels, tried, seed)


def tree_model(train: DataFrame, depth: int = 10, min_leaf: int = 3):
    dt_ = DecisionTreeClassifier(labelCol="label", impurity="entropy", maxDepth=depth,
                                 minInstancesPerNode=min_leaf, seed=SEED)
    return scaled_pipeline(FEATURES, dt_, scale=False).fit(train)


def fit_logistic(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Ticket probabilities of the test rows. The model is kept with its scaler, see keep_model."""
    train, test = ticket_data(spark, data_dir)
    return _prob_out(keep_model(spark, fit_logistic_model(train), "ticket-logistic", model_path).transform(test))


def predict_at_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    train, test = ticket_data(spark, data_dir)
    return _prob_out(fit_logistic_model(train).transform(test), threshold)


def fit_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = ticket_data(spark, data_dir)
    return _prob_out(tree_model(train).transform(test))


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = ticket_data(spark, data_dir)
    return _prob_out(forest_model(train).transform(test), p=F.col("positive"))


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = ticket_data(spark, data_dir)
    gbt = GBTClassifier(labelCol="label", maxDepth=3, maxIter=50, seed=SEED)
    return _prob_out(scaled_pipeline(FEATURES, gbt, scale=False).fit(train).transform(test))


def svm_model(train: DataFrame, c: float = 1.0, cols=FEATURES, features_col: str | None = None):
    svc = LinearSVC(labelCol="label", regParam=c_to_reg(c, train.count()), standardization=False, maxIter=200)
    if features_col:
        return svc.setFeaturesCol(features_col).fit(train)
    return scaled_pipeline(cols, svc).fit(train)


def fit_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = ticket_data(spark, data_dir)
    return _margin_out(svm_model(train).transform(test))


def spread(rows: DataFrame, most: int = 50_000) -> DataFrame:
    """``rows`` in so many partitions that each has about ``most`` of them or fewer, for steps that make rows much wider."""
    parts = math.ceil(rows.count() / most)
    return rows.repartition(parts) if parts > rows.rdd.getNumPartitions() else rows


def fit_kernel_svm(spark: SparkSession, data_dir: str, landmarks: int = 256, c: float = 100.0) -> DataFrame:
    """RBF-kernel SVM approximated by a Nystroem map of the scaled features, then a linear SVM."""
    from quarry.operators.kernels import nystroem_columns
    from quarry.operators.sampling import sample_rows
    train, test = ticket_data(spark, data_dir)
    scaler = scaled_pipeline(FEATURES, LogisticRegression(maxIter=1)).getStages()[:2]
    from pyspark.ml import Pipeline
    prep = Pipeline(stages=scaler).fit(train)
    def vec(df):
        return prep.transform(df).withColumn("x", vector_to_array("features")).drop("raw_features", "features")
    tr, te = vec(train), vec(test)
    keyed = tr.withColumn("__k", F.concat_ws("|", *ID))
    picked = sample_rows(keyed, "__k", landmarks, SEED).select("x").collect()
    lm = np.array([np.asarray(r[0], dtype=np.float64) for r in picked])
    gamma = 1.0 / len(FEATURES)
    from pyspark.ml.functions import array_to_vector
    def mapped(df):
        return nystroem_columns(df, "x", lm, gamma, "phi").withColumn("kfeat", array_to_vector("phi"))
    model = svm_model(mapped(spread(tr)), c, features_col="kfeat")
    return _margin_out(model.transform(mapped(te)))


def fit_bagging(spark: SparkSession, data_dir: str, trees: int = 10) -> DataFrame:
    """Unpruned trees on bootstrap samples using all features; probability is the vote share."""
    train, test = ticket_data(spark, data_dir)
    forest = forest_model(train, trees, levels=30, tried=len(FEATURES))
    votes = forest._replace(shares=(forest.shares > 0.5).astype(float))
    return _prob_out(votes.transform(test), p=F.col("positive"))


def station_model(train: DataFrame, l1_share: float = 0.0):
    lr = LogisticRegression(labelCol="label", family="multinomial", regParam=c_to_reg(1.0, train.count()),
                            elasticNetParam=l1_share, standardization=False, maxIter=300)
    return scaled_pipeline(STATION_FEATURES, lr).fit(train)


def fit_station_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = station_data(spark, data_dir)
    return _class_out(station_model(train).transform(test))


def compare_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of each station type under models whose penalties differ; types without test rows are left out.

    ``accuracy`` is that of the whole model and the same on all of its rows.
    """
    train, test = station_data(spark, data_dir)
    found = []
    for penalty, l1_share in PENALTIES.items():
        report = M.class_report(_class_out(station_model(train, l1_share).transform(test)), "actual", "predicted", STATIONS)
        accuracy = F.max(F.when(F.col("name") == "accuracy", F.col("f1"))).over(Window.partitionBy())  # of seven rows
        found.append(report.withColumn("accuracy", accuracy).where(F.col("name").isin(STATIONS) & (F.col("support") > 0)).select(
            F.lit(penalty).alias("penalty"), F.col("name").alias("class"), "precision", "recall", "f1", "support", "accuracy"))
    return union_all(*found)


def _class_out(pred: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(s) for s in STATIONS])
    probs = vector_to_array("probability")
    idx = F.col("prediction").cast("int")
    return pred.select(*ID, "actual", F.element_at(names, idx + 1).alias("predicted"),
                       F.element_at(probs, idx + 1).alias("probability"))


def mlp_model(train: DataFrame):
    mlp = MultilayerPerceptronClassifier(labelCol="label", layers=[3, 16, 8, 4], seed=SEED, maxIter=300)
    return scaled_pipeline(STATION_FEATURES, mlp).fit(train)


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = station_data(spark, data_dir)
    return _class_out(mlp_model(train).transform(test))


def top_station_classes(spark: SparkSession, data_dir: str, top: int = 2) -> DataFrame:
    train, test = station_data(spark, data_dir)
    pred = mlp_model(train).transform(test)
    pairs = F.arrays_zip(vector_to_array("probability").alias("p"), F.array(*[F.lit(s) for s in STATIONS]).alias("c"))
    ranked = F.array_sort(pairs, lambda a, b: F.when(a["p"] > b["p"], -1).when(a["p"] < b["p"], 1)
                          .when(a["c"] < b["c"], -1).when(a["c"] > b["c"], 1).otherwise(0))
    return pred.select(*ID, F.posexplode(F.slice(ranked, 1, top))).select(
        *ID, (F.col("pos") + 1).cast("int").alias("position"), F.col("col.c").alias("class_name"),
        F.col("col.p").alias("probability"))


def throughput_data(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = read_raw(spark, data_dir, "device_raw")
    st = F.lower(F.trim(F.col("stationtype")))
    ind = [F.coalesce((st == s).cast("double"), F.lit(0.0)).alias(f"is_{s}") for s in ("ax", "ac", "n", "g", "a1")]
    rows = raw.where(F.col("latencyaverage").isNotNull() & F.col("rssi").isNotNull()
                     & (F.col("throughputactiveaverage") > 0))
    df = rows.select(*ID, F.col("latencyaverage").cast("double"), F.col("rssi").cast("double"), *ind,
                     F.log(F.col("throughputactiveaverage").cast("double")).alias("y"))
    return df.where(F.col("loaded_at") < F.lit(CUTOFF)), df.where(F.col("loaded_at") >= F.lit(CUTOFF))


def throughput_model(train: DataFrame):
    cols = ["latencyaverage", "rssi", "is_ax", "is_ac", "is_n", "is_g", "is_a1"]
    from pyspark.ml import Pipeline
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw"),
                            MinMaxScaler(inputCol="raw", outputCol="features"),
                            GBTRegressor(labelCol="y", featuresCol="features", maxDepth=5, maxIter=60, seed=SEED)])
    return pipe.fit(train)


def fit_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = throughput_data(spark, data_dir)
    return throughput_model(train).transform(test).select(*ID, "y", "prediction")


def holdout_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss of three models on training and test rows, beside that of a constant guess made from the training rows."""
    found = []

    def measure(name: str, model, splits: tuple[DataFrame, DataFrame], loss: Column, baseline: Column) -> None:
        for split, rows in zip(("train", "test"), splits):
            found.append(model.transform(rows).agg(F.count("*").alias("n_rows"), loss.alias("loss"), baseline.alias("baseline"))
                         .select(F.lit(name).alias("model"), F.lit(split).alias("split"), "n_rows", "loss", "baseline"))

    label = F.col("label").cast("int")
    for name, splits, fit in (("ticket", ticket_data(spark, data_dir), fit_logistic_model),
                              ("station", station_data(spark, data_dir), station_model)):
        counts = {int(r["label"]): r["count"] for r in splits[0].groupBy("label").count().collect()}
        shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, n / sum(counts.values()))])
        measure(name, fit(splits[0]), splits, M.log_loss(F.get(vector_to_array("probability"), label)),
                M.log_loss(F.coalesce(F.try_element_at(shares, label), F.lit(0.0))))
    splits = throughput_data(spark, data_dir)
    mean = splits[0].agg(F.avg("y")).first()[0]
    measure("throughput", throughput_model(splits[0]), splits, M.squared_loss(F.col("y"), F.col("prediction")),
            M.squared_loss(F.col("y"), F.lit(mean)))
    return union_all(*found)


# ------------------------------------------------------------ evaluation

def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "device_raw").where(
        F.col("ticket_7d").isNotNull() & F.col("latencyaverage").isNotNull())
    pred = raw.select(F.col("ticket_7d").alias("y"), F.when(F.col("latencyaverage") >= 10, 1).otherwise(0).alias("p"))
    return M.binary_metrics(pred, "y", "p").select("tp", "fp", "fn", "tn", "precision", "recall", "f1", "f5")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "device_raw").where(
        F.col("ticket_7d").isNotNull() & F.col("latencyaverage").isNotNull())
    rows = raw.select(F.col("ticket_7d").alias("y"), F.col("latencyaverage").cast("double").alias("s"),
                      F.when(F.col("latencyaverage") >= 10, 1.0).otherwise(0.0).alias("h"))
    return spark.createDataFrame([(M.roc_auc(rows, "y", "s"), M.roc_auc(rows, "y", "h"))],
                                 "auc_score double, auc_hard double")


def _throughput_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "device_raw")
    st = F.lower(F.trim(F.col("stationtype")))
    t = F.log(F.col("throughputactiveaverage").cast("double"))
    pred = (F.when(t >= 12.6, "ax").when(t >= 11.85, "ac").when(t >= 11.05, "n").otherwise("g"))
    return raw.where(st.isin(*STATIONS) & (F.col("throughputactiveaverage") > 0)).select(
        st.alias("actual"), pred.alias("predicted"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion(_throughput_rule(spark, data_dir), "actual", "predicted")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.class_report(_throughput_rule(spark, data_dir), "actual", "predicted", STATIONS)


def _scores(pred: DataFrame, score: str) -> dict:
    auc = M.roc_auc(pred, "label", score)
    m = M.binary_metrics(pred, "label", "prediction", betas=(1.0,)).first()
    total = m["tp"] + m["fp"] + m["fn"] + m["tn"]
    return {"auc": auc, "accuracy": (m["tp"] + m["tn"]) / total if total else None,
            "precision": m["precision"], "recall": m["recall"], "f1": m["f1"]}


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = [("fit_logistic", fit_logistic, "probability"), ("fit_tree", fit_tree, "probability"),
            ("fit_forest", fit_forest, "probability"), ("fit_boosted", fit_boosted, "probability"),
            ("fit_linear_svm", fit_linear_svm, "margin")]
    rows = []
    for name, fn, score in runs:
        s = _scores(fn(spark, data_dir), score)
        rows.append((name, s["auc"], s["accuracy"], s["precision"], s["recall"], s["f1"]))
    return spark.createDataFrame(rows, "model string, auc double, accuracy double, precision double, "
                                       "recall double, f1 double")


def save_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scaler and model together, load them in a new session, score from both."""
    from pyspark.ml import PipelineModel
    train, test = ticket_data(spark, data_dir)
    model = fit_logistic_model(train)
    path = new_area(spark, "ticket-model")
    save_pipeline(model, path)
    loaded = PipelineModel.read().session(spark.newSession()).load(path)
    fitted = model.transform(test).select(*test.columns, positive_probability().alias("probability_fitted"))
    return loaded.transform(fitted).select(*ID, "probability_fitted",
                                           positive_probability().alias("probability_loaded"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = ticket_data(spark, data_dir)
    imp = forest_model(train).importances
    total = float(imp.sum()) or 1.0
    vals = [(f, float(v) / total) for f, v in zip(FEATURES, imp)]
    order = sorted(range(len(vals)), key=lambda i: (-vals[i][1], vals[i][0]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame([(f, v, rank[i]) for i, (f, v) in enumerate(vals)],
                                 "feature string, importance double, rank int")


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = ticket_data(spark, data_dir)
    coef = fit_logistic_model(train).stages[-1].coefficients.toArray()
    kept = sorted([(f, float(c)) for f, c in zip(FEATURES, coef) if abs(c) >= 0.01], key=lambda x: x[1])
    return spark.createDataFrame([(f, c, i + 1) for i, (f, c) in enumerate(kept)],
                                 "feature string, coefficient double, position int")


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = ticket_data(spark, data_dir)
    model = tree_model(train)
    tree = model.stages[-1]
    rules = tree_leaf_rules(tree.toDebugString, FEATURES)
    leaves = tree.copy().setLeafCol("leaf").transform(model.stages[0].transform(train))
    counts = leaves.groupBy(F.col("leaf").cast("int").alias("leaf_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives"))
    text = spark.createDataFrame(list(enumerate(rules)), "leaf_id int, rule string")
    return text.join(counts, "leaf_id").select(
        "leaf_id", "rule", F.when(F.col("positives") / F.col("rows") >= 0.5, 1).otherwise(0).alias("prediction"),
        "rows", "positives")


def grid_search(spark: SparkSession, data_dir: str, folds: int = 3, model_path: str | None = None) -> DataFrame:
    """Cross-validated AUC per (depth, min_leaf); folds stratified by label via seeded-hash order.

    The best setting is fitted again on all training rows, and that model is kept, see keep_model.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
    train, _ = ticket_data(spark, data_dir)
    h = seeded_hash(SEED, F.concat_ws("|", *[F.col(c).cast("string") for c in ID]))
    pos = with_position(train.withColumn("__h", h), "__pos", order=["label", "__h", *ID])
    firsts = {r["label"]: r["first"] for r in pos.groupBy("label").agg(F.min("__pos").alias("first")).collect()}
    first_of = F.create_map(*[x for k, v in firsts.items() for x in (F.lit(k), F.lit(v))])
    data = pos.withColumn("fold", F.pmod(F.col("__pos") - first_of[F.col("label")], F.lit(folds)).cast("int"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    tree = DecisionTreeClassifier(labelCol="label", impurity="entropy", seed=SEED)
    pipe = scaled_pipeline(FEATURES, tree, scale=False)
    # The first of equally good settings is refitted: smaller depths and larger leaves come first.
    depths, leaves = [2, 4, 6, 8, 10], [10, 3, 1]
    grid = ParamGridBuilder().addGrid(tree.maxDepth, depths).addGrid(tree.minInstancesPerNode, leaves).build()
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability", metricName="areaUnderROC",
                                       numBins=0)
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=ev, foldCol="fold", parallelism=4,
                        seed=SEED)
    model = cv.fit(data)
    keep_model(spark, model.bestModel, "ticket-tree", model_path)
    rows = []
    for pm, mean, std in zip(grid, model.avgMetrics, model.stdMetrics):
        rows.append((pm[tree.maxDepth], pm[tree.minInstancesPerNode], float(mean), float(std)))
    best = sorted(rows, key=lambda r: (-r[2], r[0], -r[1]))[0]
    out = [(d, m, mean, std, (d, m) == (best[0], best[1])) for d, m, mean, std in rows]
    data.unpersist()
    return spark.createDataFrame(out, "max_depth int, min_leaf int, mean_auc double, std_auc double, best boolean")


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 5) -> DataFrame:
    """Drop in test AUC when one feature is permuted among the test rows (Breiman 2001).

    Each copy of a feature's values is put in the order of its own seeded hash and dealt
    to the rows by position, all copies in one pass. The forest sees only the bins of
    values, so these are dealt, and it scores each kind of row once: its AUC needs no more
    than the number of rows of a kind.
    """
    train, test = ticket_data(spark, data_dir)
    model = forest_model(train)
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in ID])
    rows = with_position(test.withColumn("key", key), "position", order=["key", *FEATURES, "label"])
    hashes = [seeded_hash(SEED, F.lit(f), F.lit(r), F.col("key"), F.col("position")) for f in FEATURES for r in range(repeats)]
    base = checkpoint(binned(rows, FEATURES, model.bounds).select("position", "bins", "label", F.array(*hashes).alias("hashes")))
    feature = F.floor(F.col("copy") / repeats).cast("int")
    copies = base.select("position", "bins", F.posexplode("hashes").alias("copy", "hash")).select(
        "copy", "hash", "position", F.get("bins", feature).alias("value"))
    dealt = _by_hash(copies, base.count()).select("copy", F.col("place").alias("position"), "value")
    permuted = dealt.join(base.select("position", "bins", "label"), "position").select("copy", "label", F.array(
        *[F.when(feature == k, F.col("value")).otherwise(F.col("bins")[k]) for k in range(len(FEATURES))]).alias("bins"))
    as_is = base.select(F.lit(-1).alias("copy"), "label", "bins")
    kinds = union_all(*[r.groupBy("copy", "label", "bins").agg(F.count("*").alias("n")) for r in (as_is, permuted)])
    aucs = {r["copy"]: r["auc"] for r in M.grouped_roc_auc(model.score_bins(kinds), "copy", "label", "positive", "n").collect()}
    out = []
    for k, f in enumerate(FEATURES):
        drops = [aucs[-1] - aucs[k * repeats + r] for r in range(repeats)]
        out.append((f, float(np.mean(drops)), float(np.std(drops, ddof=1)) if len(drops) > 1 else 0.0))
    return spark.createDataFrame(out, "feature string, mean_drop double, std_drop double")


def _by_hash(copies: DataFrame, size: int, most: int = 100_000) -> DataFrame:
    """``copies`` with ``place``, from 1: that of a row in its ``copy`` by ``hash`` and then ``position``.

    Each copy has ``size`` rows. A 32-bit hash says by itself in which part of about ``most`` rows
    a row is, so parts are sorted apart, and places go on from the number of rows in those before.
    """
    parted = copies.withColumn("part", F.shiftright(F.col("hash") * math.ceil(size / most), 32))
    before = Window.partitionBy("copy").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("copy", "part").count().select("copy", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("copy", "part").orderBy("hash", "position"))
    return parted.withColumn("place", within).join(F.broadcast(starts), ["copy", "part"]).withColumn(
        "place", F.col("start") + F.col("place")).drop("part", "start")


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = ticket_data(spark, data_dir)
    model = forest_model(train)
    grid = F.explode(F.array(*[F.lit(float(v)) for v in range(0, 31, 2)]))
    held = test.withColumn("latency", grid).withColumn("latencyaverage", F.col("latency"))
    pred = model.transform(held)
    return pred.groupBy("latency").agg(F.avg("positive").alias("mean_probability"))


def global_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = ticket_data(spark, data_dir)
    forest = forest_model(train)
    black_train = forest.transform(train).select(*ID, *FEATURES, (F.col("positive") >= 0.5).cast("double").alias("bb"), "label")
    surrogate = DecisionTreeClassifier(labelCol="bb", maxDepth=3, seed=SEED)
    sm = scaled_pipeline(FEATURES, surrogate, scale=False).fit(black_train)
    black_test = forest.transform(test).select(*ID, *FEATURES, (F.col("positive") >= 0.5).cast("double").alias("bb"), "label")
    scored = sm.transform(black_test)
    agree = scored.agg(F.avg((F.col("prediction") == F.col("bb")).cast("double"))).first()[0]
    auc = M.roc_auc(scored.select("label", positive_probability().alias("p")), "label", "p")
    leaves = (sm.stages[-1].numNodes + 1) // 2
    return spark.createDataFrame([(agree, auc, leaves)], "agreement double, surrogate_auc double, leaves int")


def local_surrogate(spark: SparkSession, data_dir: str, samples: int = 100, ridge: float = 1.0) -> DataFrame:
    """LIME-style weights (Ribeiro et al. 2016) for every test report at once.

    Each report gets ``samples`` seeded Gaussian perturbations in standardised
    feature space; the forest scores them; a kernel-weighted ridge fit per report
    gives the weights. A report's perturbations never leave its task, and many fits
    are solved together.
    """
    train, test = ticket_data(spark, data_dir)
    forest = forest_model(train)
    forest = forest._replace(shares=forest.shares.mean(axis=0, keepdims=True))  # all that scores need
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()
    spreads = np.array([stats[f"s_{c}"] or 1.0 for c in FEATURES])
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in ID])
    rows = with_position(test.withColumn("__key", key), "row_id", order=["__key", *FEATURES, "label"])
    width = 0.75 * math.sqrt(len(FEATURES))

    def fit(ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        z = np.stack([np.random.default_rng([SEED, i]).standard_normal((samples, len(FEATURES))) for i in ids])
        z[:, 0] = 0.0  # the report itself
        y = forest.score(points[:, None] + z * spreads)
        x = np.concatenate([np.ones((*z.shape[:2], 1)), z], axis=2)
        weighted = (x * np.exp(-(z ** 2).sum(axis=2) / width ** 2)[:, :, None]).transpose(0, 2, 1)
        reg = ridge * np.eye(x.shape[2])
        reg[0, 0] = 0.0
        return np.linalg.solve(weighted @ x + reg, weighted @ y[:, :, None])[:, :, 0]

    @F.pandas_udf("array<double>")
    def explain(row_id: pd.Series, *features: pd.Series) -> pd.Series:
        ids, points = row_id.to_numpy(), np.column_stack(features)
        return pd.Series([w for k in range(0, len(ids), 1000) for w in fit(ids[k:k + 1000], points[k:k + 1000])])

    return rows.select(*ID, explain("row_id", *FEATURES).alias("w")).select(
        *ID, F.col("w")[0].alias("intercept"), *[F.col("w")[i + 1].alias(f"w_{c}") for i, c in enumerate(FEATURES)])


def decision_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = ticket_data(spark, data_dir)
    model = fit_logistic_model(train, cols=["latencyaverage", "rssi"])
    grid = (spark.range(0, 31).select(F.col("id").cast("double").alias("latencyaverage"))
            .withColumn("rssi", F.explode(F.sequence(F.lit(-95), F.lit(-25))))
            .withColumn("rssi", F.col("rssi").cast("double")))
    pred = model.transform(grid)
    p = positive_probability()
    return pred.select(F.col("latencyaverage").alias("latency"), "rssi", p.alias("probability"),
                       F.when(p >= 0.5, 1).otherwise(0).alias("prediction"))


def ensemble_correlation(spark: SparkSession, data_dir: str, trees: int = 10) -> DataFrame:
    train, test = ticket_data(spark, data_dir)
    model = forest_model(train, trees=trees)
    scored = model.transform(test, each=True).select(*[F.col("trees")[i].alias(f"t{i}") for i in range(trees)])
    n = trees
    one = scored.agg(*[F.corr(f"t{i}", f"t{j}").alias(f"c{i}_{j}") for i in range(n) for j in range(n)]).first()
    m = np.array([[one[f"c{i}_{j}"] if one[f"c{i}_{j}"] is not None else np.nan for j in range(n)]
                  for i in range(n)])
    summary = float(np.nansum(m) / (n * n) - 1.0 / n)
    rows = [(i, j, None if np.isnan(m[i, j]) else float(m[i, j]), summary) for i in range(n) for j in range(n)]
    return spark.createDataFrame(rows, "tree_i int, tree_j int, corr double, summary double")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective per iteration of named logistic runs, and per-round test log-loss of boosting."""
    train, test = ticket_data(spark, data_dir)
    rows = []
    for run, c in (("logistic_c1", 1.0), ("logistic_c0.01", 0.01)):
        lr = fit_logistic_model(train, c=c).stages[-1]
        rows += [(run, i, float(v)) for i, v in enumerate(lr.summary.objectiveHistory)]
    gbt_model = scaled_pipeline(FEATURES, GBTClassifier(labelCol="label", maxDepth=3, maxIter=30, seed=SEED),
                                scale=False).fit(train)
    losses = gbt_model.stages[-1].evaluateEachIteration(gbt_model.stages[0].transform(test))
    rows += [("boosted_test_logloss", i, float(v)) for i, v in enumerate(losses)]
    return spark.createDataFrame(rows, "run string, iteration int, loss double")


def fit_stacking(spark: SparkSession, data_dir: str, folds: int = 5, k: int = 5) -> DataFrame:
    """Logistic model over out-of-fold SVM margins, k-NN vote shares and tree probabilities."""
    from pyspark.ml import Pipeline
    from quarry.operators.neighbors import box_knn
    train, test = ticket_data(spark, data_dir)
    prep = Pipeline(stages=scaled_pipeline(FEATURES, LogisticRegression(maxIter=1)).getStages()[:2]).fit(train)
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in ID])
    tr = with_position(prep.transform(train).withColumn("__key", key), "rid", order=["__key", *FEATURES, "label"])
    tr = tr.withColumn("fold", F.pmod(seeded_hash(SEED, F.col("__key")), F.lit(folds)).cast("int"))
    tr = tr.persist(StorageLevel.MEMORY_AND_DISK)
    te = with_position(prep.transform(test).withColumn("__key", key), "rid", order=["__key", *FEATURES, "label"])
    te = te.withColumn("rid", -F.col("rid"))

    def base_outputs(fit_rows: DataFrame, apply_rows: DataFrame) -> DataFrame:
        svc = svm_model(fit_rows, features_col="features")
        tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=5, seed=SEED).fit(fit_rows)
        out = svc.transform(apply_rows).select("rid", margin().alias("svm"))
        t = tree.transform(apply_rows).select("rid", positive_probability().alias("tree"))
        return out.join(t, "rid")

    def points(rows: DataFrame, part: Column) -> DataFrame:
        return rows.select(F.col("rid").alias("id"), vector_to_array("features").alias("vec"), part.cast("int").alias("part"))

    # A training row's neighbours come from the other folds, a test row's from all.
    corpus = points(tr, F.col("fold"))
    near = box_knn(corpus.unionByName(points(te, F.lit(-1))), corpus, k)
    labels = tr.select(F.col("rid").alias("neighbor_id"), F.col("label").alias("nl"))
    knn = checkpoint(near.join(labels, "neighbor_id").groupBy(F.col("query_id").alias("rid")).agg(F.avg("nl").alias("knn")))

    # The fold fits are independent Spark jobs; submit them concurrently.
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=folds) as pool:
        parts = list(pool.map(lambda f: checkpoint(base_outputs(tr.where(F.col("fold") != f),
                                                                tr.where(F.col("fold") == f))), range(folds)))
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    meta_train = tr.select("rid", "label").join(oof, "rid").join(knn, "rid")
    meta_test = te.select("rid", *ID, "label").join(base_outputs(tr, te), "rid").join(knn, "rid")
    final = LogisticRegression(labelCol="label", regParam=c_to_reg(1.0, tr.count()), standardization=False)
    model = scaled_pipeline(["svm", "knn", "tree"], final).fit(meta_train)
    out = _prob_out(model.transform(meta_test))
    return out


# ------------------------------------------------------ reference SQL (DuckDB)

BINARY_METRICS_SQL = """
WITH c AS (SELECT count_if(ticket_7d = 1 AND latencyaverage >= 10) AS tp,
                  count_if(ticket_7d = 0 AND latencyaverage >= 10) AS fp,
                  count_if(ticket_7d = 1 AND latencyaverage < 10) AS fn,
                  count_if(ticket_7d = 0 AND latencyaverage < 10) AS tn
           FROM device_raw WHERE ticket_7d IS NOT NULL AND latencyaverage IS NOT NULL),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT tp, fp, fn, tn, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
       coalesce(26 * precision * recall / nullif(25 * precision + recall, 0), 0) AS f5
FROM m
"""

ROC_AUC_SQL = """
WITH r AS (SELECT ticket_7d AS y, CAST(latencyaverage AS DOUBLE) AS s,
                  CASE WHEN latencyaverage >= 10 THEN 1.0 ELSE 0.0 END AS h
           FROM device_raw WHERE ticket_7d IS NOT NULL AND latencyaverage IS NOT NULL),
p AS (SELECT s, h FROM r WHERE y = 1), n AS (SELECT s, h FROM r WHERE y = 0)
SELECT (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0 END) FROM p, n)
         / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) AS auc_score,
       (SELECT sum(CASE WHEN p.h > n.h THEN 1.0 WHEN p.h = n.h THEN 0.5 ELSE 0 END) FROM p, n)
         / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) AS auc_hard
"""

_THROUGHPUT_RULE = """
SELECT lower(trim(stationtype)) AS actual,
       CASE WHEN ln(throughputactiveaverage) >= 12.6 THEN 'ax' WHEN ln(throughputactiveaverage) >= 11.85 THEN 'ac'
            WHEN ln(throughputactiveaverage) >= 11.05 THEN 'n' ELSE 'g' END AS predicted
FROM device_raw
WHERE lower(trim(stationtype)) IN ('ax', 'ac', 'n', 'g') AND throughputactiveaverage > 0
"""

CONFUSION_MATRIX_SQL = f"""
SELECT actual, predicted, count(*) AS rows FROM ({_THROUGHPUT_RULE}) GROUP BY ALL
"""

CLASS_REPORT_SQL = f"""
WITH r AS ({_THROUGHPUT_RULE}),
c AS (SELECT unnest(['ax', 'ac', 'n', 'g']) AS name),
k AS (SELECT name,
             coalesce((SELECT count_if(actual = name AND predicted = name) FROM r)
                      / nullif((SELECT count_if(predicted = name) FROM r), 0), 0) AS precision,
             coalesce((SELECT count_if(actual = name AND predicted = name) FROM r)
                      / nullif((SELECT count_if(actual = name) FROM r), 0), 0) AS recall,
             (SELECT count_if(actual = name) FROM r) AS support FROM c),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM k)
SELECT name, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END), count(*) FROM r
"""
