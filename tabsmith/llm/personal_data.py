"""Personal data in texts: exact formats, and look-alikes that boosted trees accept.

Everything runs as DataFrame expressions inside Spark, without Python workers.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabsmith.session import workspace
from tabsmith.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95
CHUNK = 100  # matches
BUCKET = 512  # code points

# Each pattern finds its leftmost, longest matches in one pass over a text of any length: a
# match starts where its first run of characters starts, or right after the match before it,
# and repeated parts never give back what they took.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Wider nets, whose finds may overlap each other and the exact ones.
WIDE = {
    "address": r"(?<![^\s<(\[])[^\s@<>()\[\]]{1,64}+(?:@|\x20?[\[(]at[\])]\x20?)[^\s@<>()\[\]]{3,255}+",
    "number": r"\+?\(?[0-9][0-9\x20()./-]{6,38}[0-9]",
    "dotted": r"(?<![0-9.])[0-9]{1,3}+(?:[.:-][0-9]{1,3}+){3}(?![0-9])",
}
FEATURES = ["length", "digits", "letters", "capitals", "dots", "spaces", "dashes", "plus", "at", "groups", "longest_group",
            "first_digit", "digits_before", "digits_after", "letter_before", "letter_after", "mark_before"]


def find_spans(text: Column, pattern: str, marker: str) -> Column:
    """All matches of ``pattern`` as (start, end, found, before, after), in code points. ``before``
    and ``after`` hold up to 12 characters of the text between neighbouring matches. Texts without
    any of the characters in ``marker`` are skipped."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)
    spans_type = "array<struct<start:int,end:int,found:string,before:string,after:string>>"
    none = F.array().cast(spans_type)

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["p"])
        end = start + F.length(x["m"])
        span = F.struct(start.alias("start"), end.alias("end"), x["m"].alias("found"),
                        F.right(x["p"], F.lit(12)).alias("before"), F.left(x["next"], F.lit(12)).alias("after"))
        return F.struct(end.alias("at"), F.concat(a["out"], F.array(span)).alias("out"))

    def next_chunk(a: Column, chunk: Column) -> Column:
        walked = F.array(F.aggregate(chunk, F.struct(a["at"].alias("at"), none.alias("out")), step))
        return F.transform(walked, lambda w: F.struct(w["at"].alias("at"), F.concat(a["out"], F.array(w["out"])).alias("out")))[0]

    # Appending copies an array, so matches are walked in chunks; that keeps the work linear.
    chunks = lambda z: F.transform(F.sequence(F.lit(0), F.size(z), F.lit(CHUNK)), lambda i: F.slice(z, i + 1, CHUNK))
    matches = F.array(F.arrays_zip(found.alias("m"), F.slice(pieces, 1, F.size(found)).alias("p"), F.slice(pieces, 2, F.size(found)).alias("next")))
    spans = F.transform(matches, lambda z: F.aggregate(
        chunks(z), F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans_type}>").alias("out")),
        next_chunk, lambda a: F.flatten(a["out"])))[0]
    return F.when(text.rlike(marker) & (F.size(found) > 0), spans).otherwise(none)


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _exact_spans(text: Column, number: int, kind: str, marker: str) -> Column:
    valid = F.filter(find_spans(text, BASE[kind], marker), lambda s: _valid(kind, s["found"]))
    return F.transform(valid, lambda s: F.struct(
        s["start"].alias("start"), F.lit(number).alias("kind_no"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _count(text: Column, chars: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{chars}]", ""))


def _features(found: Column, before: Column, after: Column) -> dict[str, Column]:
    groups = F.filter(F.split(found, "[^0-9]+"), lambda g: g != "")
    return {
        "length": F.length(found), "digits": _count(found, "0-9"), "letters": _count(found, "A-Za-z"), "capitals": _count(found, "A-Z"),
        "dots": _count(found, "."), "spaces": _count(found, r"\x20"), "dashes": _count(found, "-"), "plus": _count(found, "+"), "at": _count(found, "@"),
        "groups": F.size(groups), "longest_group": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        "first_digit": F.coalesce(F.expr("try_cast(regexp_extract(found, '[0-9]', 0) as int)"), F.lit(-1)),
        "digits_before": _count(before, "0-9"), "digits_after": _count(after, "0-9"),
        "letter_before": before.rlike(r"\p{L}$").cast("int"), "letter_after": after.rlike(r"^\p{L}").cast("int"),
        "mark_before": before.rlike("[=:#\"'/_]$").cast("int"),
    }


def _kind_of(found: Column) -> Column:
    digits = _count(found, "0-9")
    return (F.when(found.contains("@") | found.rlike(r"[\[(]at[\])]"), "email").when(found.rlike(r"^(\+|00)"), "phone")
            .when(found.rlike(r"^[0-9]{1,3}([.:-][0-9]{1,3}){3}$"), "ip").when(digits >= 14, "card").otherwise("phone"))


def _plausible(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    return (F.when(kind == "ip", _valid("ip", F.regexp_replace(found, "[:-]", "."))).when(kind == "card", _valid("card", found))
            .when(kind == "phone", F.length(F.regexp_replace(digits, "^00", "")).between(7, 15)).otherwise(found.rlike(r"[^.]\.[A-Za-z0-9-]")))


def _rewritten(kind: Column, found: Column, pick: Column) -> Column:
    """An exact match in one of the forms that the exact patterns miss."""
    def one_of(*forms: Column) -> Column:
        return F.element_at(F.array(*forms), (F.pmod(pick, F.lit(len(forms))) + 1).cast("int"))

    digits, bare = F.regexp_replace(found, "[^0-9]", ""), F.substring(found, 2, F.length(found))
    return (F.when(kind == "email", one_of(*[F.replace(found, F.lit("@"), F.lit(at)) for at in ("[at]", "(at)", " [at] ", " (at) ")]))
            .when(kind == "ip", F.replace(found, F.lit("."), F.lit("-")))
            .when(kind == "card", one_of(*[F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", f"$1{mark}") for mark in "./"]))
            .otherwise(one_of(bare, F.concat(F.lit("00"), bare), F.regexp_replace(bare, r"[\x20-]+", "."), F.regexp_replace(bare, r"[\x20-]+", "/"))))


def fit_candidates(candidates: DataFrame, precision: float = PRECISION) -> tuple[GBTClassificationModel | None, float]:
    """Boosted trees that tell personal data from other finds by format and context, and the
    lowest score from which on at least ``precision`` of held-out finds are right.

    Learns from all finds; ``label`` is 1 for personal data. Finds with equal features are counted
    and weigh as many as they are, so the trees read few rows. A fifth, chosen by hash, is held
    out. Without finds of both kinds there is no model."""
    held = (F.pmod(F.xxhash64("found", "row", "start"), F.lit(5)) == 0).alias("held")
    path = workspace(candidates.sparkSession, "personal-data-finds")
    candidates.groupBy(held, "label", *FEATURES).agg(F.count("*").cast("double").alias("n")).write.parquet(path)
    finds = candidates.sparkSession.read.parquet(path)
    if finds.where("not held").select("label").distinct().count() < 2:
        return None, 1.0
    trees = GBTClassifier(labelCol="label", featuresCol="x", weightCol="n", maxIter=10, maxDepth=4, stepSize=0.3, seed=1)
    model = trees.fit(_vectors(finds.where("not held")))
    scored = _scored(model, finds.where("held")).groupBy(F.floor(F.col("score") * 100).alias("score")).agg(
        F.sum("n"), F.sum(F.col("n") * F.col("label"))).collect()
    total = right = 0
    threshold = 1.01
    for score, n, good in sorted(scored, reverse=True):
        total, right = total + n, right + good
        if right >= precision * total:
            threshold = score / 100
    return model, threshold


def _vectors(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="x").transform(df)


def _scored(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return model.transform(_vectors(df)).withColumn("score", vector_to_array("probability")[1])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find email addresses, IP addresses, card numbers and phone numbers in whole texts.

    Valid matches of the exact patterns always count. Wider patterns propose further spans,
    which may overlap. Boosted trees learn to tell exact matches, rewritten in forms that the
    exact patterns miss ("[at]", no plus sign, other separators), from the finds that touch no
    exact match; of the latter, those above a calibrated threshold are added.

    Returns one row per input row: the id, ``base`` and ``added``, arrays of (start, kind_no,
    kind, end) in order, counted in code points with the end exclusive. Null texts count as
    empty. Repeated rows each get a row; other columns are ignored; an empty table gives no
    rows."""
    spark = docs.sparkSession
    path = workspace(spark, "personal-data")
    text = F.coalesce(F.col("text"), F.lit(""))
    marker = {"email": "@", "ip": "[0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": r"\+[0-9]"}
    base = [_exact_spans(text, n, kind, marker[kind]) for n, kind in enumerate(KINDS)]
    wide = [find_spans(text, pattern, "@|[\\[(]at" if name == "address" else "[0-9]") for name, pattern in WIDE.items()]
    docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id", F.monotonically_increasing_id().alias("row"), F.sort_array(F.concat(*base)).alias("base"),
        F.concat(*wide).alias("wide")).write.parquet(path)
    rows = spark.read.parquet(path)

    kind = _kind_of(F.col("found"))
    finds = rows.select("row", F.explode("wide").alias("w")).select("row", "w.*").dropDuplicates(["row", "start", "end"])
    buckets = F.explode(F.sequence(F.floor(F.col("start") / BUCKET), F.floor((F.col("end") - 1) / BUCKET))).alias("bucket")
    exact = rows.select("row", F.explode("base").alias("b")).select("row", "b.*").select(
        "row", F.col("start").alias("from"), F.col("end").alias("to"), F.col("kind").alias("known"), buckets)
    touched = finds.select("row", "start", "end", buckets).join(exact, ["row", "bucket"]).where("from < end and to > start").groupBy(
        "row", "start", "end").agg(F.max(F.expr("if(from = start and to = end, known, null)")).alias("known"), F.lit(1).alias("touched"))
    finds = finds.join(touched, ["row", "start", "end"], "left")
    candidates = finds.where("touched is null").where(_plausible(kind, F.col("found"))).withColumn("label", F.lit(0))
    other_forms = finds.where("known is not null").withColumn("label", F.lit(1)).withColumn(
        "found", _rewritten(F.col("known"), F.col("found"), F.xxhash64("found", "row", "start")))
    features = _features(F.col("found"), F.col("before"), F.col("after"))
    model, threshold = fit_candidates(candidates.unionByName(other_forms).withColumns(features))
    if model is None:
        return rows.select(F.col("id").alias(id_col), "base", F.slice("base", 1, 0).alias("added"))
    number = F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int") - 1
    added = _scored(model, candidates.withColumns(features)).where(F.col("score") >= threshold).groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", number.alias("kind_no"), kind.alias("kind"), "end"))).alias("added"))
    return rows.join(added, "row", "left").select(F.col("id").alias(id_col), "base", F.coalesce("added", F.slice("base", 1, 0)).alias("added"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the
    first counts."""
    return F.aggregate(
        F.sort_array(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.when(s["start"] >= a["at"], F.struct(
            s["end"].alias("at"), F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("<"), s["kind"], F.lit(">")).alias("out"))).otherwise(a),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.sort_array(F.concat("base", "added"))).alias("spans"))
