"""Credentials in texts, told apart by who owns them.

Candidates are found by pattern and hashed. The hashes are counted over the
whole corpus by distinct repositories (documents) and owners (sources): a value
that many owners hold is a copied example; one that a single owner or few hold
looks live. Live values are then searched for wherever they stand alone,
without the key word that gave them away.

Everything is Spark SQL: no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import cut
from salescope.llm.spans import SPAN, apart, listed, matches, of_kind

KEY = r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
ASSIGN = KEY + r"""["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"[0-9a-f]{24,}+"
KINDS = ("assign", "access", "hex")
LEAST_LENGTH = {"assign": 6, "access": 20, "hex": 24}

# A value held by more owners than this is a published example.
LIVE_OWNERS = 2
# A live value has at least so many different characters, letters and digits among them.
LIVE_CHARACTERS = 6
# Whatever an assigned value may look like, with a letter and a digit as live ones have.
BARE = r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*+[0-9])(?=[0-9+/_.=-]*+[A-Za-z])[A-Za-z0-9+/_.=-]{6,}+"


def credential_spans(text: Column) -> Column:
    """Spans of all kinds, by start, then kind."""
    text = F.coalesce(text, F.lit(""))
    lower = F.lower(text)
    likely = {"assign": F.regexp_like(lower, F.lit("passw|secret|token|api_?key")), "access": F.contains(text, F.lit("AKIA")),
              "hex": F.lit(True)}
    patterns = {"assign": (ASSIGN, 1), "access": (ACCESS, 0), "hex": (HEX, 0)}

    def long_enough(kind: str) -> Column:
        return F.filter(matches(text, *patterns[kind]), lambda s: F.length(s["value"]) >= LEAST_LENGTH[kind])

    found = [of_kind(kind, F.when(likely[kind], long_enough(kind)).otherwise(F.array().cast(SPAN))) for kind in KINDS]
    order = lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("place"), s.alias("span"))
    return F.transform(F.array_sort(F.transform(F.concat(*found), order)), lambda s: s["span"])


def unstopped(value: Column | str) -> Column:
    """A value without full stops at its end: they end the sentence, not the value."""
    return F.regexp_replace(value, r"\.+$", "")


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners per credential, and whether it looks live.

    ``candidates`` has ``value, repository, owner``. Rows are merged per value,
    repository and owner before they are counted, so a value that a third of
    all documents hold is spread over many tasks. An unknown owner counts as one.
    """
    hashed = F.sha2("value", 256).alias("hash")
    varied = (F.size(F.array_distinct(F.split("value", ""))) >= LIVE_CHARACTERS) & F.regexp_like(
        "value", F.lit("[0-9]")) & F.regexp_like("value", F.lit("[A-Za-z]"))
    once = candidates.select(hashed, varied.alias("varied"), "repository", F.coalesce("owner", F.lit("")).alias("owner"))
    per_owner = once.distinct().groupBy("hash", "varied", "owner").agg(F.count("repository").alias("repositories"))
    return per_owner.groupBy("hash", "varied").agg(
        F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners")).select(
            "hash", "repositories", "owners", (F.col("varied") & (F.col("owners") <= LIVE_OWNERS)).alias("live"))


def found_secrets(docs: DataFrame) -> DataFrame:
    """All credentials of every row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id, credentials, reused, n_live, n_example``: ``credentials``
    are spans (``kind, start, end, value``) by start, then kind; ``reused`` are
    places where a live value of any document stands alone (kind ``reused``);
    the counts tell how many credentials are owner-specific and how many copied
    examples. A null text counts as empty. Repeated rows are treated each for
    itself; an empty table gives an empty result; further columns are ignored.
    """
    text_key = F.xxhash64("text").alias("text_key")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key, F.col("source").alias("owner"),
                       credential_spans(F.col("text")).alias("credentials"),
                       matches(F.coalesce("text", F.lit("")), BARE).alias("bare"))
    rows = cut(rows)
    named = rows.select("text_key", F.coalesce("doc_id", "text_key").alias("repository"), "owner", F.explode("credentials").alias("c"))
    owned = cut(ownership(named.select(unstopped("c.value").alias("value"), "repository", "owner")))

    value = unstopped("b.value")
    live = owned.where("live").select("hash")
    alone = (rows.select("text_key", F.explode("bare").alias("b"))
             .select("text_key", F.col("b.start").alias("start"), (F.col("b.start") + F.length(value)).alias("end"), value.alias("value"))
             .withColumn("hash", F.sha2("value", 256)).join(live, "hash").drop("hash").distinct())
    known = named.select("text_key", "c.start", "c.end").distinct()
    reused = apart(alone, known).groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct(
        F.lit("reused").alias("kind"), "start", "end", "value"))).alias("reused"))
    judged = (named.select("text_key", "c").distinct().withColumn("hash", F.sha2(unstopped("c.value"), 256)).join(owned, "hash")
              .groupBy("text_key").agg(F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_example")))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string>>")
    extra = judged.join(reused, "text_key", "full")
    return rows.select("doc_id", "text_key", "credentials").join(extra, "text_key", "left").select(
        "doc_id", "credentials", F.coalesce("reused", none).alias("reused"),
        F.coalesce("n_live", F.lit(0)).cast("long").alias("n_live"), F.coalesce("n_example", F.lit(0)).cast("long").alias("n_example"))


def summary(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the credentials' places, and all places, per document."""
    count = lambda kind: F.size(F.filter("credentials", lambda e: e["kind"] == kind)).cast("long").alias(f"n_{kind}")
    every = F.transform(F.array_sort(F.transform(F.concat("credentials", "reused"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, (*KINDS, "reused"))), s["kind"]).alias("place"), s.alias("span")))),
        lambda s: s["span"])
    return found.select("doc_id", *(count(k) for k in KINDS), F.sha2(listed(F.col("credentials")), 256).alias("base_sha256"),
                        listed(every).alias("spans"), "n_live", "n_example", F.size("reused").cast("long").alias("n_reused"))
