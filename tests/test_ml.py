import os

import pytest
from pyspark.sql import functions as F

from support import assert_same
from spindle.functions.colour import rgb_from_lab
from spindle.ml import colours, forecast
from spindle.ml.split import split_sides


def test_lab_known_values(spark):
    df = spark.createDataFrame([(255, 0, 0), (0, 0, 255), (0, 0, 0)], "R INT, G INT, B INT")
    got = [tuple(round(v, 2) for v in (r.lab_l, r.lab_a, r.lab_b)) for r in colours.with_lab(df).collect()]
    assert got == [(53.24, 80.09, 67.2), (32.3, 79.19, -107.86), (0.0, 0.0, 0.0)]


def test_hsv_known_values(spark):
    df = spark.createDataFrame([(255, 255, 0), (187, 0, 187), (150, 150, 150)], "R INT, G INT, B INT")
    got = [tuple(round(v, 4) for v in (r.h, r.s, r.v)) for r in colours.with_hsv(df).collect()]
    assert got == [(0.1667, 1.0, 1.0), (0.8333, 1.0, 0.7333), (0.0, 0.0, 0.5882)]


def test_lab_inverse_round_trip(spark):
    df = spark.range(0, 4096).select(
        (F.col("id") % 16 * 17).alias("R"), ((F.col("id") / 16).cast("int") % 16 * 17).alias("G"),
        ((F.col("id") / 256).cast("int") * 17).alias("B"))
    lab = colours.with_lab(df)
    r, g, b = rgb_from_lab(F.col("lab_l"), F.col("lab_a"), F.col("lab_b"))
    err = lab.select(F.greatest(F.abs(r - F.col("R")), F.abs(g - F.col("G")), F.abs(b - F.col("B"))).alias("e"))
    assert err.agg(F.max("e")).first()[0] < 1e-6


def test_saved_lab_stage_matches_columns(spark):
    df = spark.createDataFrame([(12, 200, 99), (255, 255, 255)], "R INT, G INT, B INT")
    a = colours.with_lab(df).collect()
    b = colours.lab_stage().transform(df).collect()
    for x, y in zip(a, b):
        assert (x.lab_l, x.lab_a, x.lab_b) == pytest.approx((y.lab_l, y.lab_a, y.lab_b))


def test_split_is_repeatable_and_layout_free(spark, sf_dir):
    tmax = spark.read.parquet(os.path.join(sf_dir, "tmax.parquet"))
    a = split_sides(tmax, 42).where("side = 'validation'")
    b = split_sides(tmax.repartition(7), 42).where("side = 'validation'")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    counts = {r.side: r.n for r in forecast.tmax_split(tmax, 42).collect()}
    assert sum(counts.values()) == tmax.count()


def test_split_share_on_larger_input(spark, data_root):
    tmax = spark.read.parquet(os.path.join(data_root, "sf0.1", "tmax.parquet"))
    counts = {r.side: r.n for r in forecast.tmax_split(tmax, 42).collect()}
    assert abs(counts["validation"] / sum(counts.values()) - 0.25) <= 0.01


def test_yesterday_pairs_match_sql(spark, sf_dir, duck):
    assert_same(forecast.run_tmax_with_yesterday(spark, sf_dir), duck, forecast.TMAX_WITH_YESTERDAY_SQL)


def test_yesterday_never_bridges_gaps(spark):
    import datetime as dt
    rows = [("s", dt.date(2017, 1, d), 50.0, 0.0, 1.0, float(d)) for d in (1, 2, 4)]
    df = spark.createDataFrame(rows, "station STRING, date DATE, latitude FLOAT, longitude FLOAT, "
                                     "elevation FLOAT, tmax FLOAT")
    got = [(str(r.date), r.yesterday_tmax) for r in forecast.tmax_with_yesterday(df).collect()]
    assert got == [("2017-01-02", 1.0)]


@pytest.mark.slow
def test_forecast_acceptance(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    metrics = forecast.run_train_forecast(spark, sf).first()
    assert metrics.r2 >= 0.85
    imp = {r.feature: r.importance for r in forecast.run_forecast_feature_importances(spark, sf).collect()}
    assert set(imp) == set(forecast.WITH_YESTERDAY) and abs(sum(imp.values()) - 1) < 1e-6
    assert max(imp, key=imp.get) == "yesterday_tmax"
    held = forecast.run_evaluate_forecast(spark, sf).first()
    assert held.r2 >= 0.85
    nxt = forecast.run_forecast_next_day(spark, sf)
    latest = (spark.read.parquet(os.path.join(sf, "tmax.parquet")).where("tmax IS NOT NULL")
              .groupBy("station").agg(F.max(F.struct("date", "tmax")).alias("l"))
              .select("station", F.date_add("l.date", 1).alias("date"), F.col("l.tmax").alias("last")))
    joined = nxt.join(latest, ["station", "date"])
    assert joined.count() == nxt.count() == latest.count()
    close = joined.where(F.abs(F.col("prediction") - F.col("last")) <= 15).count()
    assert close >= 0.95 * joined.count()


@pytest.mark.slow
def test_colour_classifier_beats_constant(spark, data_root):
    events = spark.read.parquet(os.path.join(data_root, "sf0.01", "events.parquet"))
    palette = [("black", 0, 0, 0), ("white", 255, 255, 255), ("grey", 128, 128, 128),
               ("red", 200, 30, 40), ("orange", 240, 140, 30), ("yellow", 235, 220, 50),
               ("green", 50, 160, 70), ("blue", 40, 70, 200), ("purple", 130, 50, 160),
               ("pink", 240, 150, 190), ("brown", 130, 80, 40)]
    rgb = events.select((F.col("event_id") % 256).cast("int").alias("R"),
                        ((37 * F.col("event_id") + 11) % 255).cast("int").alias("G"),
                        ((101 * F.col("event_id") + 29) % 253).cast("int").alias("B"))
    df = rgb.withColumn("word", colours.nearest_named_colour(F.col("R"), F.col("G"), F.col("B"), palette))
    f1 = {r.space: r.f1 for r in colours.colour_classifier(df).collect()}
    share = df.groupBy("word").count().agg(F.max("count")).first()[0] / df.count()
    constant_f1 = share * (2 * share / (1 + share))
    assert f1["rgb"] >= 0.5 and f1["lab"] >= 0.5
    assert min(f1.values()) > constant_f1


def test_each_colour_is_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def red(i):
        computed.add(1)
        return i * 37 % 256

    # Colours made up for the test.
    df = spark.range(0, 400, 1, 2).select(red("id").alias("R"), F.lit(9).alias("G"), F.lit(9).alias("B"))
    df = df.withColumn("word", F.when(F.col("R") > 99, "red").otherwise("black"))
    _, f1 = colours.fit_colour_model(df, "rgb", n_labels=2)
    assert f1 > 0.5 and computed.value == 400


def test_tree_models_on_generated_boxes(spark):
    # Generated boxes, made up for the test: the volume is the product of
    # three uniform sides, and its sign follows from the sides' signs.
    from spindle.ml.metrics import binary_auc, regression_metrics
    from spindle.ml.split import train_validation_split
    from spindle.ml.trees import binarize, fit_gbt_classifier, fit_gbt_regressor
    from spindle.sources.readers import generate_table
    boxes = generate_table(spark, 4000, {"length": (-50, 50), "width": (-50, 50), "height": (-50, 50)})
    again = generate_table(spark, 4000, {"length": (-50, 50), "width": (-50, 50), "height": (-50, 50)})
    assert boxes.exceptAll(again.repartition(5)).count() == 0
    boxes = boxes.withColumn("volume", F.col("length") * F.col("width") * F.col("height"))
    train, test = train_validation_split(boxes, 1)
    reg = fit_gbt_regressor(train, ["length", "width", "height"], "volume", max_iter=20)
    assert regression_metrics(reg.transform(test), "volume").first().r2 > 0.5
    signs = boxes
    for c in ("length", "width", "height"):
        signs = binarize(signs, c, 0.0, f"{c}_pos")
    signs = binarize(signs, "volume", 0.0, "positive")
    train, test = train_validation_split(signs, 1)
    clf = fit_gbt_classifier(train, ["length_pos", "width_pos", "height_pos"], "positive", max_iter=10)
    assert binary_auc(clf.transform(test), "positive") > 0.95


def test_training_rows_are_kept_in_few_parts(spark):
    from spindle.ml.trees import keep_for_training
    cores = spark.sparkContext.defaultParallelism
    many = keep_for_training(spark.range(0, 1000, 1, 5 * cores))
    assert many.rdd.getNumPartitions() == cores and many.storageLevel.useMemory
    assert sorted(r.id for r in many.collect()) == list(range(1000))
    assert keep_for_training(spark.range(0, 10, 1, 1)).rdd.getNumPartitions() == 1


def test_nested_json_reader_skips_malformed(spark, tmp_path):
    from spindle.sources.readers import read_amenities_json
    # made-up amenity records, one of them deliberately broken
    (tmp_path / "a.json").write_text(
        '{"amenid": "1", "amenity": "cafe", "tags": {"cuisine": "sushi"}, "timestamp": "2020-01-01 10:00:00"}\n'
        '{not json\n'
        '{"amenid": "2", "amenity": "bench", "tags": null, "ts": "2021-01-01 00:00:00"}\n')
    df = read_amenities_json(spark, str(tmp_path))
    rows = df.select("amenid", F.try_variant_get("tags", "$.cuisine", "string").alias("c"),
                     F.try_variant_get("tags", "$.missing", "string").alias("m"), "ts").collect()
    assert [(r.amenid, r.c, r.m, str(r.ts)) for r in rows] == [
        ("1", "sushi", None, "2020-01-01 10:00:00"), ("2", None, None, "2021-01-01 00:00:00")]


def test_saved_model_scores_raw_rows(spark, sf_dir, tmp_path):
    from pyspark.ml import PipelineModel
    path = str(tmp_path / "model")
    metrics = forecast.run_train_forecast_today_only(spark, sf_dir, model_path=path).first()
    assert metrics.r2 is not None and metrics.rmse > 0
    model = PipelineModel.load(path)
    raw = spark.read.parquet(os.path.join(sf_dir, "tmax.parquet"))
    scored = model.transform(raw)
    assert "prediction" in scored.columns and scored.where("prediction IS NOT NULL").count() > 0
