"""Credentials in documents, including ones that only context gives away.

Some strings are secrets by their form: assignments to names like
``password``, access keys, long hexadecimal runs.  Others are weak evidence
alone: a user name, a mixed letter-and-digit string, a service address.  Weak
parts are linked by an interval join within a scope of a few hundred characters
and reported only where complementary parts stand together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import store

#: Kind -> (what it proves, pattern, group whose length counts, least length).
#: The first three count by themselves.
KINDS = {
    "assign": ("secret", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": ("identifier", r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("secret", r"[0-9a-f]{24,}", 0, 24),
    "user": ("identifier", r"\b(?i:user(?:name)?|login|client_id|account)\x20*[:=]\x20*[A-Za-z0-9_.@-]{3,}", 0, 3),
    "key": ("secret", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]{0,99}[0-9])(?=[0-9+/]{0,99}[A-Za-z])[A-Za-z0-9+/]{20,}", 0, 20),
    "host": ("endpoint", r"\b(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9_.:@-]+", 0, 8),
}
STRONG = ("assign", "access", "hex")
#: Texts without a match of this have no strong part and no identifier.
ANY = r"(?i:passw|secret|token|api_?key|user|login|client_id|account)|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
SCOPE = 200


def _parts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, kind, start, stop) of every match, in characters.

    Splitting a text at a pattern gives what lies between the matches, so the
    lengths of both, added up, are the positions.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where(
        "doc_id is not null").where(F.col("text").rlike(ANY))
    lengths = lambda found: F.transform(found, F.length)
    kinds = [F.struct(F.lit(i).alias("kind"), F.lit(least).alias("least"), F.arrays_zip(
        lengths(F.split("text", pattern, -1)).alias("before"),
        lengths(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("size"),
        lengths(F.regexp_extract_all("text", F.lit(pattern), F.lit(group))).alias("value")).alias("found"))
        for i, (_, pattern, group, least) in enumerate(KINDS.values())]
    rows = texts.select("doc_id", F.xxhash64("text").alias("text"), F.inline(F.array(*kinds))).where(F.size("found") > 1)
    rows = rows.select("doc_id", "text", "kind", "least", F.posexplode("found").alias("i", "f")).select("doc_id", "text", "kind", "least", "i", "f.*").distinct()
    stop = F.sum(F.col("before") + F.coalesce("size", F.lit(0))).over(Window.partitionBy("doc_id", "text", "kind").orderBy("i"))
    return rows.withColumn("stop", stop).where("value >= least").select(
        "doc_id", "kind", (F.col("stop") - F.col("size")).alias("start"), "stop").distinct()


def secret_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """(doc_id, kind, start, stop) of every credential part to report.

    ``kind`` is the place of its name in KINDS; positions are characters, the
    end exclusive.  Strong parts are always reported.  A weak identifier needs a
    secret that begins within ``scope`` characters, a weak secret needs an
    identifier, and an endpoint needs both; weak parts that overlap a strong one
    are left out.  Null and empty texts have no parts;
    rows with a null id are left out, and rows with the same doc_id count as one
    document.
    """
    proves = F.element_at(F.array(*[F.lit(k[0]) for k in KINDS.values()]), F.col("kind") + 1)
    parts = store(_parts(documents, id_col, text_col).withColumn("proves", proves), "parts")
    strong = F.col("kind") < len(STRONG)
    weak = parts.where(~strong).withColumn("cell", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: F.floor(F.col("start") / scope) + d)))
    other = parts.where("proves <> 'endpoint'").select("doc_id", F.floor(F.col("start") / scope).alias("cell"), strong.alias("strong"),
                                                       F.col("proves").alias("with"), F.col("start").alias("at"), F.col("stop").alias("until"))
    near = (F.abs(F.col("start") - F.col("at")) <= scope) & (F.col("with") != F.col("proves"))
    inside = F.col("strong") & (F.col("at") < F.col("stop")) & (F.col("until") > F.col("start"))
    linked = weak.join(other, ["doc_id", "cell"]).groupBy("doc_id", "kind", "start", "stop", "proves").agg(
        F.count_distinct(F.when(near, F.col("with"))).alias("n"), F.max(inside).alias("inside")).where(
        ~F.col("inside") & (F.col("n") >= F.when(F.col("proves") == "endpoint", 2).otherwise(1)))
    return parts.where(strong).select("doc_id", "kind", "start", "stop").union(linked.select("doc_id", "kind", "start", "stop"))


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts of strong parts, their digest, and all spans, for every document."""
    spans = secret_spans(documents)
    name = F.array(*map(F.lit, KINDS))
    listed = lambda of: F.array_join(F.transform(F.sort_array(F.collect_list(of)), lambda s: F.concat_ws(
        ":", F.element_at(name, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")
    span = F.struct("start", "kind", "stop")
    found = spans.groupBy("doc_id").agg(
        *[F.count_if(F.col("kind") == i).alias(f"n_{kind}") for i, kind in enumerate(STRONG)],
        F.sha2(listed(F.when(F.col("kind") < len(STRONG), span)), 256).alias("base_sha256"), listed(span).alias("spans"))
    counts = [F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in STRONG]
    return documents.select(F.col("doc_id").cast("long").alias("doc_id")).join(found, "doc_id", "left").select(
        "doc_id", *counts, F.coalesce("base_sha256", F.sha2(F.lit(""), 256)).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
