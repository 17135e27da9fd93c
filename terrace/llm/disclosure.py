"""Removal of personal data, and of words that would still give it away.

Personal data are e-mail addresses, IP addresses, card numbers and phone
numbers. An identifier that occurs in several texts is a protected entity, and
the corpus shows which words go with it. Of the information I(c) = -log p(c)
that an entity c holds, a word t discloses the share

    PMI(c; t) / I(c) = 1 - log p(c | t) / log p(c),

which is 1 if the word never occurs without the entity. In texts with the
entity, words over one threshold are generalised to a placeholder, and words
over a higher one are removed.

Everything here is SQL functions. A NULL text is an empty one. Every row counts
as a document, and equal texts count once as evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.columns import free_name
from terrace.llm.frames import stored, whole_text
from terrace.operators.bit_filter import filter_of, with_maybe

#: Kinds of identifiers and their patterns, which find what the plain ones beside them find. Possessive
#: repeats, and starts only where a run of characters begins or the last match ended, keep them linear.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9](?:[ -]?[0-9])++",
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Texts that a row needs a character of for its pattern to be tried.
_HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
#: What stands for each kind of span in a cleaned text.
LABELS = {"email": "[email]", "ip": "[ip]", "card": "[card]", "phone": "[phone]", "general": "[word]", "removed": ""}
KINDS = list(LABELS)

#: Distinct texts in which an entity, and a word with it, must occur before they count as evidence.
MIN_TEXTS = 3
#: Shares of an entity's information from which a word is generalised or removed.
GENERALISE, REMOVE = 0.85, 0.95

_WORD = r"[^\p{L}]+"
_SPAN = "array<struct<start: int, kind: int, end: int, found: string>>"


def _spans(text: Column, pattern: Column, kind: Column | int, hint: Column | None = None) -> Column:
    """All matches as (start, kind, end, found), from the lengths of the matches and of what lies between them."""
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda match, gap: F.struct(match.alias("match"), F.length(gap).alias("gap")))
    kind = F.lit(kind) if isinstance(kind, int) else kind
    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"), pair["match"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(pairs, none, add)["spans"].cast(_SPAN)
    return F.when(F.coalesce(text.rlike(pattern) if hint is None else hint, F.lit(False)), spans).otherwise(F.array().cast(_SPAN))


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double, less 9 if over 9."""
    backwards = F.reverse(digits)
    ones = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(F.when(i % 2 == 1, backwards).otherwise(F.translate(backwards, "0123456789", "0246813579")), i, F.lit(1)).cast("int"))
    return F.aggregate(ones, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def _holds(kind: str, span: Column) -> Column:
    """Whether a match is what it looks like."""
    digits = F.regexp_replace(span["found"], "[^0-9]", "")
    if kind == "ip":
        return span["found"].rlike(r"^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def identifiers(text: Column) -> Column:
    """The identifiers in a text, ordered by start and kind."""
    found = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        hint = text.contains(_HINTS[kind]) if _HINTS[kind] else text.rlike("[0-9](?:[ -]?[0-9]){11}")
        found.append(F.filter(_spans(text, F.lit(pattern), number, hint), lambda span: _holds(kind, span)))
    return F.array_sort(F.concat(*found))


def _disclosing(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(digest, word, share): the words of each text that disclose much of an entity in it."""
    texts = found.groupBy("digest").agg(F.count("*").alias("copies"), F.any_value("spans").alias("spans")).where(F.size("spans") > 0)
    named = texts.select("digest", "copies", F.explode(F.array_distinct(F.transform("spans", lambda span: F.lower(span["found"])))).alias("entity"))
    entities = named.groupBy("entity").agg(F.count("*").alias("texts"), F.sum("copies").alias("with_entity")).where(F.col("texts") >= MIN_TEXTS)
    protected = stored(named.join(entities.select("entity", "with_entity"), "entity"))

    bare = F.lower(F.regexp_replace(F.col("text"), "|".join(f"(?:{pattern})" for pattern in PATTERNS.values()), " "))
    words = F.array_distinct(F.filter(F.split(bare, _WORD), lambda word: F.length(word) >= 3))
    carriers = with_maybe(docs, F.col("digest"), filter_of(protected, F.col("digest")), "maybe").where("maybe").drop("maybe")
    carried = carriers.join(protected.select("digest").distinct(), "digest", "left_semi").select("digest", F.explode(words).alias("word")).distinct()
    carried = stored(carried)
    candidates = stored(carried.groupBy("word").count().where(F.col("count") >= MIN_TEXTS).select("word"))

    everywhere = with_maybe(docs.select(F.explode(words).alias("word")), F.col("word"), filter_of(candidates, F.col("word")), "maybe").where("maybe")
    with_word = everywhere.groupBy("word").agg(F.count("*").alias("with_word")).join(candidates, "word", "left_semi")
    total = found.count()
    # No word found more often than this can pass the threshold, whatever its entity.
    most = protected.agg(F.max(F.col("with_entity") * F.pow(total / F.col("with_entity"), F.lit(1 - GENERALISE)))).first()[0] or 0
    rare = stored(with_word.where(F.col("with_word") <= most))
    together = carried.join(rare, "word").join(protected, "digest")
    pairs = together.groupBy("entity", "word").agg(
        F.count("*").alias("texts"), F.sum("copies").alias("both"), F.max("with_word").alias("with_word"), F.max("with_entity").alias("with_entity")
    )
    share = 1 - F.log(F.col("both") / F.col("with_word")) / F.log(F.col("with_entity") / F.lit(total))
    telling = pairs.where((F.col("texts") >= MIN_TEXTS) & (F.col("with_entity") < total)).select("entity", "word", share.alias("share")).where(F.col("share") >= GENERALISE)
    return stored(carried.join(protected.select("digest", "entity"), "digest").join(telling, ["entity", "word"]).groupBy("digest", "word").agg(F.max("share").alias("share")))


def _word_spans(docs: DataFrame, telling: DataFrame) -> DataFrame:
    """(digest, words): where the disclosing words stand in each text."""
    by_kind = [("general", F.col("share") < REMOVE), ("removed", F.col("share") >= REMOVE)]
    lists = telling.groupBy("digest").agg(*(F.array_sort(F.collect_set(F.when(test, F.col("word")))).alias(kind) for kind, test in by_kind))
    maybe = with_maybe(docs, F.col("digest"), filter_of(telling, F.col("digest")), "maybe").where("maybe").dropDuplicates(["digest"])
    spans = []
    for kind, _ in by_kind:
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(kind, "|"), F.lit(r")(?!\p{L})"))
        spans.append(_spans(F.col("text"), pattern, KINDS.index(kind), F.size(kind) > 0))
    return stored(maybe.join(lists, "digest").select("digest", F.concat(*spans).alias("words")))


def personal_spans(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, spans, digest) for every document: its identifiers and disclosing words, ordered by start and kind.

    A span is (start, kind, end, found) in code points, `kind` being its place in
    KINDS. Words within an identifier are not marked again.
    """
    keyed = docs.select(F.col(id_column).alias("doc_id"), whole_text(text).alias("text")).withColumn("digest", F.md5(F.col("text").cast("binary")))
    found = stored(keyed.select("doc_id", "digest", identifiers(F.col("text")).alias("spans")))
    texts = keyed.select("digest", "text")
    marked = found.join(_word_spans(texts, _disclosing(texts, found)), "digest", "left")
    apart = lambda word: ~F.exists("spans", lambda span: (span["start"] < word["end"]) & (word["start"] < span["end"]))
    words = F.filter(F.coalesce("words", F.array().cast(_SPAN)), apart)
    return marked.select(F.col("doc_id").alias(id_column), F.array_sort(F.concat("spans", words)).alias("spans"), "digest")


def cleaned(text: Column, spans: Column) -> Column:
    """The text with every span replaced by the label of its kind; of overlapping spans, the first gives the label."""
    labels = F.array(*(F.lit(label) for label in LABELS.values()))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = F.concat(done["parts"], F.array(gap, F.get(labels, span["kind"])))
        parts = F.when(span["start"] >= done["at"], fresh).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    return F.aggregate(spans, none, add, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def without_personal_data(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with cleaned texts; only texts that have something to clean are shuffled."""
    digest, maybe, spans = (free_name(docs.columns, name) for name in ("digest", "maybe_personal", "spans"))
    found = personal_spans(docs, id_column, text).where(F.size("spans") > 0).select(F.col("digest").alias(digest), F.col("spans").alias(spans))
    found = stored(found.dropDuplicates([digest]))
    keyed = docs.withColumn(digest, F.md5(whole_text(text).cast("binary")))
    tested = with_maybe(keyed, F.col(digest), filter_of(found, F.col(digest)), maybe)
    personal = tested.where(F.col(maybe)).join(found, digest, "left")
    personal = personal.withColumn(text, F.when(F.col(spans).isNotNull(), cleaned(F.col(text), F.col(spans))).otherwise(F.col(text)))
    return tested.where(~F.col(maybe)).select(*docs.columns).unionByName(personal.select(*docs.columns))
