"""Personal data in texts, and words that give it away.

Mail addresses, IP addresses, card and phone numbers are found by pattern. They
are the protected entities. Other words can reveal them too: the corpus tells
how much. A word discloses the share of an entity's information content that it
carries (its pointwise mutual information with the entity, over the entity's own
information). The estimate is smoothed, so an entity met only once has disclosing
words as well. Words above a threshold are generalised, or removed where they
all but name the entity.

Everything is Spark SQL: no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.joins import broadcast_if_bounded
from salescope.llm.shared import cut
from salescope.llm.spans import SPAN, apart, in_pieces, listed, matches, named, of_kind

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

# Words to each side of an entity that count as its context.
CONTEXT_WORDS = 8
CONTEXT_CHARS = 200
# Documents' worth of belief that a word and an entity are independent; a few documents then prove less than many.
PRIOR_DOCUMENTS = 1
GENERALISE, REMOVE = 0.6, 0.9
# Marks belong to words: lower case turns some letters into a letter and a mark.
WORD_SPLIT = r"[^\p{L}\p{N}\p{M}]+"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a digit string has a valid check digit."""
    from_right = F.split(F.reverse(number), "")

    def value(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(place % 2 == 0, digit.cast("int")).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    worth = F.transform(F.filter(from_right, lambda d: d != ""), value)
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10 == 0


def entity_spans(text: Column) -> dict[str, Column]:
    """Valid spans of each kind; a match that fails its check is dropped."""
    text = F.coalesce(text, F.lit(""))
    small = lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3) & (
        F.coalesce(F.substring(F.regexp_replace(part, "^0+", ""), 1, 3).try_cast("int"), F.lit(0)) <= 255)
    return {
        "email": F.when(F.contains(text, F.lit("@")), matches(text, EMAIL)).otherwise(F.array().cast(SPAN)),
        "ip": F.filter(matches(text, IP), lambda s: F.forall(F.split(s["value"], r"\."), small)),
        "card": F.filter(matches(text, CARD), lambda s: F.length(digits(s["value"])).between(16, 19)
                         & passes_luhn(digits(s["value"]))),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(
            matches(text, PHONE), lambda s: F.length(digits(s["value"])).between(8, 15))).otherwise(F.array().cast(SPAN)),
    }


def found_entities(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with the array ``entities`` of spans by kind, then start."""
    spans = entity_spans(F.col("text"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.concat(*(of_kind(k, spans[k]) for k in KINDS)).alias("entities"))


def surroundings(text: Column, entities: Column) -> Column:
    """Hash of each entity with the ``CONTEXT_CHARS`` characters before and after it.

    Each row of ``PIECE`` entities is cut out of the text first, for finding a
    place in a text takes time in proportion to the text before it.
    """
    part = lambda string, begin, end: F.substring(string, (begin + 1).cast("int"), (end - begin).cast("int"))
    from_ = lambda e: F.greatest(e["start"] - CONTEXT_CHARS, F.lit(0))

    def of_piece(piece: Column) -> Column:
        begin = F.array_min(F.transform(piece, from_))
        end = F.array_max(F.transform(piece, lambda e: e["end"])) + CONTEXT_CHARS
        window = F.struct(begin.alias("begin"), part(text, begin, end).alias("text"))
        return named(window, lambda w: F.transform(piece, lambda e: F.struct(
            F.xxhash64(e["kind"], e["value"]).alias("entity"),
            part(w["text"], from_(e) - w["begin"], e["start"] - w["begin"]).alias("before"),
            part(w["text"], e["end"] - w["begin"], e["end"] - w["begin"] + CONTEXT_CHARS).alias("after"))))

    return F.flatten(F.transform(in_pieces(entities), of_piece))


def entity_disclosures(docs: DataFrame, entities: DataFrame, least: float = GENERALISE) -> DataFrame:
    """Words that reveal an entity: ``entity, word, disclosure`` (``least`` to 1), ``entity`` being a hash.

    ``entities`` has ``text`` and ``entities`` of the documents that hold any.
    Entities, words and their meetings are all counted in documents, so copies
    of a text change nothing in the word's share of the entity.
    """
    one = (entities.select(F.monotonically_increasing_id().alias("row"), surroundings(F.col("text"), F.col("entities")).alias("around"))
           .select("row", F.explode("around").alias("e")).select("row", "e.*"))
    before, after = (F.split(F.lower(side), WORD_SPLIT) for side in ("before", "after"))
    words = lambda side: F.filter(side, lambda w: F.length(w) >= 3)
    near = F.concat(F.slice(F.reverse(words(before)), 1, CONTEXT_WORDS), F.slice(words(after), 1, CONTEXT_WORDS))
    contexts = cut(one.select("row", "entity", F.array_distinct(near).alias("near")))
    joint = (contexts.select("row", "entity", F.explode("near").alias("word")).distinct()
             .groupBy("entity", "word").agg(F.count(F.lit(1)).alias("together")))
    held = contexts.select("row", "entity").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("holders"))
    joint = cut(joint.join(held, "entity"))
    terms = broadcast_if_bounded(joint.select("word").distinct())
    frequency = (docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), WORD_SPLIT))).alias("word"))
                 .join(terms, "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("documents")))
    share = F.col("holders") / F.lit(float(max(docs.count(), 1)))
    chance = F.least((F.col("together") + PRIOR_DOCUMENTS * share) / (F.col("documents") + PRIOR_DOCUMENTS), F.lit(1.0))
    disclosure = F.when(share >= 1, 0.0).otherwise(1 - F.log(chance) / F.log(share))
    return (joint.join(frequency, "word").select("entity", "word", disclosure.alias("disclosure"))
            .where(F.col("disclosure") >= least))


def disclosing_words(docs: DataFrame, entities: DataFrame, least: float = GENERALISE) -> DataFrame:
    """Words that reveal any entity, with the most that they disclose of one: ``word, disclosure``."""
    return entity_disclosures(docs, entities, least).groupBy("word").agg(F.max("disclosure").alias("disclosure"))


def sensitive_spans(docs: DataFrame) -> DataFrame:
    """All personal data of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, text_key, entities, terms``: ``text_key`` is the hash of
    the text, ``entities`` are spans (``kind, start, end, value``) by kind, then
    start; ``terms`` are the disclosing words outside of them, of kind
    ``general`` or ``removed``, by kind, then start. A null text counts as empty
    and has neither; the value of a term is in lower case. Repeated rows are treated each for itself; an empty table
    gives an empty result; further columns are ignored.
    """
    found = found_entities(docs)
    words = cut(disclosing_words(docs, found.where(F.size("entities") > 0)))
    found = cut(found.select("doc_id", F.xxhash64("text").alias("text_key"), "entities"))
    # Only texts that hold such a word are searched for its places; up to then, their keys stand for them.
    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text")
    written = keyed.select("text_key", F.explode(F.array_distinct(F.split("text", WORD_SPLIT))).alias("written"))
    held = (written.withColumn("word", F.lower("written")).join(broadcast_if_bounded(words), "word").groupBy("text_key")
            .agg(F.map_from_entries(F.collect_set(F.struct("written", "disclosure"))).alias("held")))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}\p{M}])(?:"), F.array_join(F.map_keys("held"), "|"), F.lit(r")(?![\p{L}\p{N}\p{M}])"))
    places = (keyed.join(broadcast_if_bounded(cut(held)), "text_key")
              .select("text_key", "held", F.explode(matches(F.col("text"), pattern)).alias("t"))
              .select("text_key", "t.start", "t.end", F.lower("t.value").alias("value"), F.when(F.element_at("held", F.col("t.value")) >= REMOVE, "removed")
                      .otherwise("general").alias("kind")).distinct())
    entities = found.select("text_key", F.explode("entities").alias("e")).select("text_key", "e.start", "e.end").distinct()
    terms = apart(places, entities).groupBy("text_key").agg(
        F.array_sort(F.collect_list(F.struct("kind", "start", "end", "value"))).alias("terms"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string>>")
    return found.join(terms, "text_key", "left").select(
        "doc_id", "text_key", "entities", F.coalesce("terms", none).alias("terms"))


def sanitised_text(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; removed words leave nothing."""
    text = F.coalesce(text, F.lit(""))
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        label = F.when(span["kind"] == "removed", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.when(span["start"] < done["at"], done).otherwise(F.struct(
            span["end"].alias("at"), F.concat(done["out"], gap, label).alias("out")))

    done = F.aggregate(ordered, begin, step)
    return F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))


def summary(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the entities' places, and all places, per document."""
    count = lambda kind: F.size(F.filter("entities", lambda e: e["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(k) for k in KINDS), F.sha2(listed(F.col("entities")), 256).alias("base_sha256"),
                        listed(F.concat("entities", "terms")).alias("spans"), F.size("terms").cast("long").alias("n_terms"))
