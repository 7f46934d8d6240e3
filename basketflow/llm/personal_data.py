"""Personal data in texts: exact formats, and look-alikes chosen by boosted trees."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.scratch import stored

# Formats that always count, in the order in which they are reported. Possessive quantifiers and
# the look-behinds only spare the search dead ends.
EXACT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Generous formats whose matches are only candidates. They overlap each other and the exact ones.
LOOSE = {
    "contact": r"(?<![^\s])[^\s@]{1,64}+(?:@|\x20?[(\[](?:at|AT)[)\]]\x20?)[^\s@]{3,255}+",
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().:/-]{0,2}+[0-9])++",
    "secret": r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{16,}+",
}
KINDS = [*EXACT, *LOOSE]
IP = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
CONTEXT = 16
FEATURES = ["length", "digits", "letters", "upper", "marks", "spaces", "changes", "at", "plus", "quoted", "assigned",
            "after_letter", "line_start", "cue", "luhn"]
CUES = r"(?i)(mail|phone|tel|call|fax|contact|key|token|secret|passw|card|iban|account|id)\W*$"


def _pieces(text: Column, pattern: str) -> Column:
    """Every match with the text before it: the length of that text, its start and its end.

    The last element has no match; it is what follows the last one.
    """
    return F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda before, found: F.struct(found.alias("found"), F.length(before).alias("gap"),
                                       F.substring(before, 1, CONTEXT).alias("head"),
                                       F.substring(before, -CONTEXT, CONTEXT).alias("tail")))


def _valid(kind: Column, found: Column) -> Column:
    """Whether a match of an exact format is one."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == KINDS.index("email"), True)
        .when(kind == KINDS.index("ip"), found.rlike(IP))
        .when(kind == KINDS.index("card"), n.between(13, 19) & F.expr("luhn_check(regexp_replace(found, '[^0-9]', ''))"))
        .when(kind == KINDS.index("phone"), n.between(9, 15))
        .otherwise(True)
    )


def _features(spans: DataFrame) -> DataFrame:
    """Format and context of each candidate as numbers."""
    found, tail = F.col("found"), F.coalesce("tail", F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(found, F.lit(pattern)).cast("double")

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("double")

    values = {
        "length": F.length(found).cast("double"), "digits": count("[0-9]"), "letters": count(r"\p{L}"),
        "upper": count(r"\p{Lu}"), "marks": count(r"[^\p{L}0-9\s]"), "spaces": count(r"\s"),
        "changes": count(r"(?<=[0-9])\p{L}|(?<=\p{L})[0-9]"), "at": count("@|(?i)[(\\[]at[)\\]]"),
        "plus": flag(found.startswith("+")), "quoted": flag(tail.rlike("[\"'`]$")),
        "assigned": flag(tail.rlike("[=:]\\s*[\"'`]?$")), "after_letter": flag(tail.rlike(r"\p{L}\s?$")),
        "line_start": flag(tail.rlike(r"(^|\n)$")), "cue": flag(tail.rlike(CUES)),
        "luhn": F.when(count("[0-9]").between(13, 19), F.expr("luhn_check(regexp_replace(found, '[^0-9]', ''))"))
        .otherwise(False).cast("double"),
    }
    return spans.withColumns(values)


def _choose(candidates: DataFrame) -> DataFrame:
    """The candidates that boosted trees rate like known personal data.

    The trees learn to tell candidates that touch an exact span from the others. Every second
    candidate, by hash, teaches them; the rest sets the threshold, the rating that nine tenths of
    the known ones there reach. Candidates with the same features count as one row with their
    number as its weight. Of overlapping candidates the best rated one stays.
    """
    teaches = F.xxhash64("row", "kind", "start") % 2 == 0
    lessons = stored(candidates.groupBy("known", *FEATURES).agg(
        F.count_if(teaches).alias("taught"), F.count_if(~teaches).alias("held")))
    classes = lessons.agg(F.count_if(F.col("known") & (F.col("taught") > 0)), F.count_if(~F.col("known") & (F.col("taught") > 0)),
                          F.count_if(F.col("known") & (F.col("held") > 0))).first()
    if not all(classes):
        return candidates.where(F.lit(False))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="label", weightCol="taught", maxIter=12, maxDepth=3, maxBins=32, seed=1).fit(
        assembler.transform(lessons.where("taught > 0").withColumn("label", F.col("known").cast("double"))))

    def rated(df: DataFrame) -> DataFrame:
        return trees.transform(assembler.transform(df)).withColumn("rating", vector_to_array("probability")[1])

    least = rated(lessons.where("held > 0 AND known")).agg(F.percentile("rating", F.lit(0.1), F.col("held"))).first()[0]
    by_start = Window.partitionBy("row").orderBy("start", "end", "kind")
    reach = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    best = Window.partitionBy("row", "cluster").orderBy(F.desc("rating"), F.desc(F.col("end") - F.col("start")), "start", "kind")
    return (
        rated(candidates.where(~F.col("known"))).where(F.col("rating") >= max(least, 0.5))
        .withColumn("new", F.coalesce(F.col("start") >= reach, F.lit(True)).cast("int"))
        .withColumn("cluster", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("place", F.row_number().over(best)).where("place = 1")
    )


def personal_spans(docs: DataFrame) -> DataFrame:
    """Where each text of ``docs`` (doc_id, text, any other columns) holds personal data.

    E-mail addresses, IP addresses, card numbers (13 to 19 digits that pass the Luhn check) and
    phone numbers (9 to 15 digits after a plus) are found by exact format, leftmost first and
    without overlap within a kind; a match that fails its check is dropped. Added to them are spans
    of the kinds contact, number and secret: generous patterns propose them, and boosted trees over
    their format and surroundings pick those that look like the exact ones (``_choose``).

    A null text counts as empty and has no spans. Rows are told apart even where they repeat a
    doc_id. An empty table gives an empty result.

    Returns doc_id and spans: an array of (kind, start, end, exact), positions in code points, the
    end exclusive, ordered by kind (email, ip, card, phone, contact, number, secret) and start.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        *[_pieces(text, pattern).alias(kind) for kind, pattern in (EXACT | LOOSE).items()]))
    found = None
    for i, kind in enumerate(KINDS):
        part = (rows.where(F.size(kind) > 1).select("row", F.lit(i).alias("kind"), F.posexplode(kind).alias("at", "p"))
                .select("row", "kind", "at", "p.*"))
        found = part if found is None else found.union(part)
    order = Window.partitionBy("row", "kind").orderBy("at")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    spans = stored(
        found.withColumn("start", F.sum("gap").over(order.rowsBetween(Window.unboundedPreceding, 0))
                         + F.coalesce(F.sum(F.length("found")).over(before), F.lit(0)))
        .where("found IS NOT NULL").where(_valid(F.col("kind"), F.col("found")))
        .select("row", "kind", "start", (F.col("start") + F.length("found")).alias("end"), "found", "tail"))

    exact = F.col("kind") < len(EXACT)
    by_start = Window.partitionBy("row").orderBy("start", "kind")
    ends_before = F.max(F.when(exact, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts_after = F.min(F.when(exact, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    known = F.coalesce(ends_before > F.col("start"), F.lit(False)) | F.coalesce(starts_after < F.col("end"), F.lit(False))
    candidates = stored(_features(spans.withColumn("known", known).where(~exact)))
    chosen = _choose(candidates).select("row", "kind", "start", "end")
    names = F.array(*map(F.lit, KINDS))
    listed = (
        spans.where(exact).select("row", "kind", "start", "end").union(chosen).groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("spans"))
        .select("row", F.transform("spans", lambda s: F.struct(
            F.element_at(names, s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            (s["kind"] < len(EXACT)).alias("exact"))).alias("spans"))
    )
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint, exact: boolean>>")
    return rows.select("row", "doc_id").join(listed, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def redacted(docs: DataFrame, mask: str = "*") -> DataFrame:
    """``docs`` with every personal span masked, its length unchanged; rows need distinct doc_ids.

    Returns the columns of ``docs``. Null texts stay null.
    """
    found = personal_spans(docs).where("size(spans) > 0")
    # The input's columns stay in a struct of their own until the end, so no name can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).join(
        found, F.col("row.doc_id") == F.col("doc_id"), "left")
    # From the last span to the first, so that earlier positions keep their meaning.
    masked = F.aggregate(
        F.reverse(F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"])))), F.col("row.text"),
        lambda text, s: F.overlay(text, F.repeat(F.lit(mask), (s["end"] - s["start"]).cast("int")),
                                  s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(masked)
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
