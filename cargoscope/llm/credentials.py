"""Credential scan of a corpus, judged by who else has the same value.

Every text is searched for assigned secrets, access key ids, long hexadecimal strings and
opaque tokens.  A value copied by many owners is an example from documentation; a value
that only one owner has, in a few places, looks live.  Candidates are counted by distinct owners and
repositories over the whole corpus, and each span carries that verdict.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
import pyspark.sql.functions as F

from cargoscope.llm.storage import written

VALUE = "[A-Za-z0-9+/_.=-]+"
ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?(" + VALUE + ")")
# The first group of each pattern is the value; shorter values are dropped after matching.
KINDS = {
    "assign": (ASSIGN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]{24,})", 24),
    # Opaque tokens: long unbroken runs with a digit, a capital and a small letter.
    "opaque": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
               r"([A-Za-z0-9+/_-]{32,})", 32),
}
BASE_KINDS = ("assign", "access", "hex")
# Values that more owners than this have are widely copied examples.
MAX_OWNERS = 2
# So are values in more repositories than this, even of one owner.
MAX_REPOSITORIES = 10

SPAN = "struct<start:int,kind_no:int,kind:string,end:int,value_hash:bigint>"


def _spans(text: Column, kind_no: int, kind: str) -> Column:
    """Spans of all leftmost non-overlapping matches of a kind, in code points.

    The pieces between the matches and the matches themselves give the positions.
    """
    pattern, least = KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    gaps = F.split(text, pattern, -1)
    parts = F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(acc: Column, part: Column) -> Column:
        begin = acc["at"] + F.length(part["gap"])
        end = begin + F.length(part["whole"])
        span = F.struct(begin.alias("start"), F.lit(kind_no).alias("kind_no"), F.lit(kind).alias("kind"),
                        end.alias("end"), F.xxhash64(part["value"]).alias("value_hash"))
        spans = F.when(F.length(part["value"]) >= least, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    found = F.aggregate(parts, start, step, lambda acc: acc["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def secret_spans(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                 max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """Find credentials in every text and tell live-looking ones from copied examples.

    ``docs`` needs ``doc_id``, ``text`` and the two columns that name a row's owner and
    repository (a null owner counts as one owner).  A null text counts as empty.  Returns one
    row for each document: ``doc_id`` and ``spans``, an array ordered by start and kind of
    ``start, kind_no, kind, end, owners, repositories, live`` (positions in code points, end
    exclusive).  A value is live if at most ``max_owners`` owners and ``max_repositories``
    repositories have it.  Opaque tokens that overlap another span or are not live are left out;
    all other kinds are always reported.
    """
    text = F.coalesce("text", F.lit(""))
    found = written(
        docs.select("doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                    F.col(repository).cast("string").alias("repository"),
                    F.concat(*[_spans(text, k, kind) for k, kind in enumerate(KINDS)]).alias("spans")),
        "secret-candidates")
    each = found.where(F.size("spans") > 0).select("doc_id", "owner", "repository", F.inline("spans"))
    # Distinct pairs first, so that a value copied everywhere is counted from partial results.
    owners = each.groupBy("value_hash", "owner").agg(F.count_distinct("repository").alias("repositories"))
    spread = (owners.groupBy("value_hash")
              .agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))
    judged = (each.join(spread, "value_hash")
              .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct(
                  "start", "kind_no", "kind", "end", "owners", "repositories",
                  ((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)).alias("live")))).alias("judged")))
    base = F.filter("judged", lambda s: s["kind"].isin(*BASE_KINDS))
    more = F.filter("judged", lambda s: ~s["kind"].isin(*BASE_KINDS) & s["live"] & ~F.exists(
        base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    judged = judged.select("doc_id", F.sort_array(F.concat(base, more)).alias("spans"))
    return (found.select("doc_id").join(judged, "doc_id", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType))))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the pattern matches and all spans for each document."""
    spans = secret_spans(docs)
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def joined(array: Column) -> Column:
        return F.array_join(F.transform(array, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select("doc_id", *[count(kind) for kind in BASE_KINDS], F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
