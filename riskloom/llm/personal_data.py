"""Find personal data in texts: strict patterns, plus candidates judged by boosted trees.

Strict patterns with checks (Luhn sums, number ranges, digit counts) give the
base spans, which always stay. Looser generators propose further, overlapping
spans, such as a phone number that runs into a card number and therefore fails
the strict check as one match. A proposal that fails the check of its kind, such
as a Luhn sum, is no find, and neither is a phone number or a spelled-out e-mail
address that nothing in its form or in the words before it names as one.
Gradient-boosted trees judge the others by format and context, and those above a
threshold calibrated on held-out matches are added. Everything is built-in
expressions and MLlib, so texts are never handed to Python.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.llm.tables import read_table
from riskloom.session import reliable_checkpoint

KINDS = ["email", "ip", "card", "phone"]

#: Strict patterns by kind. Possessive repeats match what the plain ones do, in linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Loose patterns by kind: spelled-out addresses, dotted quads, grouped cards, local phone formats.
LOOSE = {
    "email": r"[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}+)++",
    "ip": r"(?<![0-9])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?:\+[0-9]{1,3} ?)?(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}

#: What every match of a pattern contains, so that texts without it need no search.
NEEDED = {
    STRICT["email"]: "@", STRICT["ip"]: r"[0-9]\.[0-9]", STRICT["card"]: r"[0-9][ -]?[0-9]", STRICT["phone"]: r"\+[0-9]",
    LOOSE["email"]: r"[(\[]at[)\]]", LOOSE["ip"]: r"[0-9]\.[0-9]", LOOSE["card"]: "[0-9]{4}", LOOSE["phone"]: "[0-9]{3}",
}

#: Words before a match that name its kind, and those that name a number of another kind.
NAMES_EMAIL = r"(?i)\b(?:e-?mail|mail|contact|write|reach|address)\b[^.!?\n]*$"
NAMES_PHONE = r"(?i)\b(?:phone|telephone|tel|call|dial|ring|fax|mobile|cell|sms|text|whatsapp|contact|reach)\b[^!?\n]*$"
NAMES_OTHER = (r"(?i)\b(?:part|order|item|serial|invoice|case|version|model|reference|ref|account|tracking|isbn)"
               r"\b[.:]?(?: ?(?:no|nr|number|id|code)\b)?[.:# ]*$")
CONTEXT = 40  # characters before a match that are kept

SPAN = "struct<kind:int,start:int,stop:int,value:string,before:string>"
FEATURES = ["kind", "length", "digits", "marks", "groups", "luhn", "octets", "plus", "glued", "named", "other"]
ROUNDS, DEPTH, PRECISION = 12, 3, 0.95


def spans_of(text: str, kind: str, pattern: str) -> str:
    """SQL for all leftmost non-overlapping matches of a pattern as an array of spans in code points."""
    return f"""CASE WHEN {text} RLIKE r'{NEEDED[pattern]}' THEN aggregate(
        zip_with(regexp_extract_all({text}, r'{pattern}', 0), split({text}, r'{pattern}', -1), (value, gap) -> struct(value, gap)),
        struct(0 AS at, '' AS tail, CAST(array() AS array<{SPAN}>) AS spans),
        (found, x) -> struct(
            found.at + length(x.gap) + coalesce(length(x.value), 0) AS at,
            right(concat(found.tail, right(x.gap, {CONTEXT}), coalesce(x.value, '')), {CONTEXT}) AS tail,
            CASE WHEN x.value IS NULL THEN found.spans ELSE concat(found.spans, CAST(array(struct(
                {KINDS.index(kind)}, found.at + length(x.gap), found.at + length(x.gap) + length(x.value),
                x.value, right(concat(found.tail, right(x.gap, {CONTEXT})), {CONTEXT}))) AS array<{SPAN}>)) END AS spans),
        found -> found.spans) ELSE CAST(array() AS array<{SPAN}>) END"""


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a text have a Luhn sum divisible by 10."""
    figures = F.split(F.reverse(digits(value)), "")
    total = F.aggregate(
        F.transform(figures, lambda d, i: F.when(i % 2 == 0, F.coalesce(d.try_cast("int"), F.lit(0))).otherwise(
            F.element_at(F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), F.coalesce(d.try_cast("int"), F.lit(0)) + 1))),
        F.lit(0), lambda a, d: a + d)
    return total % 10 == 0


def octets_fit(value: Column) -> Column:
    """Whether all dotted parts are numbers up to 255."""
    return F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("double") <= 255, F.lit(False)))


def is_valid(span: Column) -> Column:
    """The check that a strict match of each kind must pass."""
    n = F.length(digits(span["value"]))
    return (
        F.when(span["kind"] == 0, F.lit(True))
        .when(span["kind"] == 1, octets_fit(span["value"]))
        .when(span["kind"] == 2, n.between(16, 19) & passes_luhn(span["value"]))
        .otherwise(n.between(8, 15)))


def has_evidence(span: Column) -> Column:
    """Whether form or context name a proposal as personal data; cards and addresses of machines have their own checks."""
    return (
        F.when(span["kind"] == 0, span["value"].rlike(r"[(\[]dot[)\]]") | span["before"].rlike(NAMES_EMAIL))
        .when(span["kind"] == 3, span["before"].rlike(NAMES_PHONE) & ~span["before"].rlike(NAMES_OTHER))
        .otherwise(F.lit(True)))


def with_features(spans: DataFrame) -> DataFrame:
    """Format and context features of a table with a span column ``s``."""
    value = F.col("s.value")
    return spans.withColumns({
        "kind": F.col("s.kind").cast("double"),
        "length": F.length(value).cast("double"),
        "digits": F.length(digits(value)).cast("double"),
        "marks": F.length(F.regexp_replace(value, r"[0-9A-Za-z]", "")).cast("double"),
        "groups": F.size(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))).cast("double"),
        "luhn": passes_luhn(value).cast("double"),
        "octets": octets_fit(value).cast("double"),
        "plus": value.startswith("+").cast("double"),
        "glued": F.col("s.before").rlike(r"[0-9A-Za-z.+-]$").cast("double"),
        "named": has_evidence(F.col("s")).cast("double"),
        "other": F.col("s.before").rlike(NAMES_OTHER).cast("double"),
    })


def judge(scanned: DataFrame) -> DataFrame | None:
    """The loose proposals (row, s, score) that boosted trees accept; None when there is nothing to learn from.

    Examples are real matches with their real context: the checked finds in
    ``base``, and all matches in ``wrong`` that fail the check of their kind. Both
    sides weigh the same. A quarter of the texts is held out to choose the lowest
    threshold with ``PRECISION``. Examples with the same features are counted
    together, so that training takes one weighted row for each kind of example.
    """
    def examples_of(spans: str, label: float) -> DataFrame:
        return scanned.select("row", F.explode(spans).alias("s")).withColumn("label", F.lit(label))

    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    alike = with_features(examples_of("base", 1.0).unionByName(examples_of("wrong", 0.0))).groupBy(
        *FEATURES, "label", (F.pmod(F.xxhash64("row"), F.lit(4)) == 0).alias("held_out")).agg(F.count(F.lit(1)).alias("n"))
    examples = reliable_checkpoint(vectors.transform(alike.sortWithinPartitions(*FEATURES, "label")).select(
        "features", "label", "held_out", "n"))
    if examples.where("NOT held_out AND label = 1").isEmpty():
        return None
    finds, all_examples = examples.agg(F.sum(F.col("label") * F.col("n")), F.sum("n")).first()
    examples = examples.withColumn("weight", F.col("n") * F.when(F.col("label") == 1, 1.0).otherwise(
        finds / max(all_examples - finds, 1)))
    model = GBTClassifier(maxIter=ROUNDS, maxDepth=DEPTH, stepSize=0.3, seed=7, weightCol="weight").fit(examples.where("NOT held_out"))
    score = F.round(vector_to_array("probability")[1], 4)
    held = model.transform(examples.where("held_out")).groupBy(score.alias("score")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("hits"), F.sum("weight").alias("n"))
    above = Window.orderBy(F.desc("score"))  # distinct rounded scores: at most 10,001 rows
    threshold = held.select("score", (F.sum("hits").over(above) / F.sum("n").over(above)).alias("precision")).where(
        F.col("precision") >= PRECISION).agg(F.min("score")).first()[0]
    threshold = 0.5 if threshold is None else max(threshold, 0.5)
    meets = F.exists("base", lambda b: (b["start"] < F.col("s.stop")) & (b["stop"] > F.col("s.start")))
    proposals = scanned.where(F.size("loose") > 0).select("row", "base", F.explode("loose").alias("s")).where(~meets).select("row", "s")
    return model.transform(vectors.transform(with_features(proposals))).where(
        score >= threshold).select("row", "s", score.alias("score"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document: doc_id, text_hash, base and added.

    ``base`` holds the strict, checked matches and ``added`` the accepted
    proposals that overlap none of them, each an array of (kind, start, stop,
    value, before) in code points, end exclusive, ordered by kind and start.
    A null text counts as empty and has no spans; repeated rows are each
    searched and returned; an empty table gives no rows; other columns are
    ignored.
    """
    strict = "concat(" + ", ".join(spans_of("text", k, p) for k, p in STRICT.items()) + ")"
    loose = "concat(" + ", ".join(spans_of("text", k, p) for k, p in LOOSE.items()) + ")"
    scanned = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text_hash", F.expr(strict).alias("base"), F.expr(loose).alias("loose"))
    scanned = reliable_checkpoint(scanned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", F.filter("base", is_valid).alias("base"),
        F.filter("loose", lambda s: is_valid(s) & has_evidence(s)).alias("loose"),
        F.array_union(F.filter("base", lambda s: ~is_valid(s)), F.filter("loose", lambda s: ~is_valid(s))).alias("wrong")))
    accepted = judge(scanned)
    nothing = F.expr(f"CAST(array() AS array<{SPAN}>)")
    if accepted is None:
        return scanned.select("doc_id", "text_hash", "base", nothing.alias("added"))
    added = accepted.groupBy("row").agg(F.array_sort(F.collect_list("s")).alias("added"))
    return scanned.join(added, "row", "left").select(
        "doc_id", "text_hash", "base", F.coalesce("added", nothing).alias("added"))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:stop``, by kind and start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")


def personal_data_report(spans: DataFrame) -> DataFrame:
    """Counts of base spans by kind, a digest of the base spans, and all spans, per document."""
    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = {i})) AS BIGINT) AS n_{k}") for i, k in enumerate(KINDS)]
    return spans.select("doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind, for example ``<email>``.

    All columns and rows stay; texts without spans, null ones too, are unchanged.
    """
    key = F.xxhash64("text")
    found = find_personal_data(docs.select("doc_id", "text")).where("size(base) + size(added) > 0")
    spans = found.dropDuplicates(["doc_id", "text_hash"]).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
        F.expr("array_sort(transform(concat(base, added), s -> struct(s.start, s.stop, s.kind)))").alias("_spans"))
    names = ", ".join(f"'<{k}>'" for k in KINDS)
    clean = F.expr(f"""aggregate(_spans, struct(0 AS at, '' AS done),
        (d, s) -> struct(greatest(d.at, s.stop) AS at, CASE WHEN s.start < d.at THEN d.done ELSE concat(
            d.done, substring(text, d.at + 1, s.start - d.at), element_at(array({names}), s.kind + 1)) END AS done),
        d -> concat(d.done, substring(text, d.at + 1)))""")
    return docs.join(spans, (F.col("doc_id") == F.col("_id")) & (key == F.col("_hash")), "left").withColumn(
        "text", F.when(F.col("_id").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, for privacy review before training."""
    return personal_data_report(find_personal_data(read_table(spark, data_dir, "documents")))
