"""Collocations: phrases whose words stand together more often than their parts' frequencies explain.

Every word occurrence leads one window of `longest` words, padded with empty
words where its piece of text ends. Only these longest windows are counted in the
text. The number of every shorter phrase is the sum over the windows that begin
with it, which ROLLUP gives; so no phrase length needs a pass of its own.

Nearly all windows are too rare to be phrases. So hashes of the windows are counted
first, which are much shorter than their words, and those with enough occurrences
fill a Bloom filter of a fixed size, which every task gets. Windows that it lacks take
part only with their first words. They are then few different ones in each part of the
text, which are added up before Spark gets them as words. Hashes decide nothing else:
all counts are those of the words themselves.

A phrase's score compares it with its two parts at the weakest cut: with the
phrase's count a and the parts' counts l and r, it is a * a / (l * r) in
millionths, rounded down. Counts are exact decimals, so products may pass 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.frames import map_arrow, slices, stored
from terrace.llm.words import mixed

#: Words in the longest phrases, and occurrences that a phrase needs.
LONGEST, OCCURRENCES = 3, 10
#: A phrase goes if a longer one around it has at least this share of its occurrences, in hundredths.
COVERED = 50
#: Bytes of text whose windows are counted together before they are shuffled.
SLICE = 4 << 20

#: 64-bit words of the filter of frequent windows, which takes 8 MB.
WORDS = 1 << 20
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

#: Ends a piece of text. No word holds this sign.
_END, _NOTHING, _SPACE = (pa.scalar(word, pa.large_string()) for word in (".", "", " "))


@dataclass(frozen=True)
class Windows:
    """The windows of `longest` words that the words of some texts lead; `texts` has the columns lang and text."""

    texts: DataFrame
    longest: int


def windows(docs: DataFrame, longest: int = LONGEST, group: str = "lang", text: str = "text", no_group: str = "und") -> Windows:
    """The windows that the words of all texts lead.

    Signs that end a clause, and line ends, end a piece. A NULL group counts as
    `no_group`, and a NULL text has no words.
    """
    return Windows(docs.select(F.coalesce(F.col(group), F.lit(no_group)).alias("lang"), F.col(text).alias("text")), longest)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in parts whose texts hold up to SLICE bytes, however small the batches are; a longer text is a part of its own."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            added = pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
            if held and size + added > SLICE:
                yield pa.concat_batches(held)
                held, size = [], 0
            held.append(part)
            size += added
    if held:
        yield pa.concat_batches(held)


@dataclass
class _Coded:
    """The windows of some texts as numbers: `lang` counts in `langs`, and each array of `leading` in `words`. `end` is the empty word."""

    langs: pa.Array
    words: pa.Array
    end: int
    lang: np.ndarray
    leading: list[np.ndarray]

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every window's language with all words but the last, and of its last word."""
        langs, words = (hash_array(held.to_numpy(zero_copy_only=False), categorize=False) for held in (self.langs, self.words))
        total = langs[self.lang]
        for codes in self.leading[:-1]:
            total = total * _MULTIPLIER + words[codes]
        return _upper_half(mixed(total)), _upper_half(words)[self.leading[-1]]


def _upper_half(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _coded(part: pa.RecordBatch, longest: int) -> _Coded:
    # Lower-cased before the cast: Arrow's ascii_lower misreads a cast slice of an array.
    texts = pc.ascii_lower(part.column("text").fill_null("")).cast(pa.large_string())
    texts = pc.replace_substring(pc.replace_substring_regex(texts, r"[.,;:!?\x0A-\x0D]+", " . "), "\t", " ")
    lists = pc.split_pattern(pc.binary_join_element_wise(texts, _END, _SPACE), " ")
    words, langs = lists.flatten().dictionary_encode(), part.column("lang").dictionary_encode()
    held, codes = words.dictionary, words.indices.to_numpy()
    end, nothing = (pc.index(held, word).as_py() for word in (_END, _NOTHING))
    lang = np.repeat(langs.indices.to_numpy(), np.diff(lists.offsets.to_numpy()))
    if nothing >= 0:
        lang, codes = lang[codes != nothing], codes[codes != nothing]
    leading = [np.append(codes, np.full(longest, end, codes.dtype))[shift : len(codes) + shift] for shift in range(longest)]
    for shift in range(1, longest):
        leading[shift] = np.where(leading[shift - 1] == end, end, leading[shift])
    inside = codes != end
    shown = pc.if_else(pc.equal(held, _END), _NOTHING, held)
    return _Coded(langs.dictionary, shown, end, lang[inside], [column[inside] for column in leading])


def _whole_keys(head: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of whole windows, made of their two hashes."""
    return (head.astype(np.int64) << 32) | last.view(np.uint32)


def _hashed(leading: Windows) -> DataFrame:
    """The hashes of all windows and their number: (head, last, count), with the same hashes in several rows."""
    longest = leading.longest

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            keys = pa.table([_whole_keys(*_coded(part, longest).hashes())], ["key"])
            found = keys.group_by("key", use_threads=False).aggregate([([], "count_all")])
            key = found.column("key").to_numpy()
            halves = (key >> 32).astype(np.int32), key.astype(np.int32)
            yield from pa.table([*halves, found.column("count_all")], ["head", "last", "count"]).to_batches(100_000)

    return map_arrow(leading.texts, counted, "head int, last int, count long")


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word of the filter that each key falls into, and its three bits there."""
    keys = mixed(keys.view(np.uint64))
    bits = np.zeros(len(keys), np.uint64)
    for shift in (0, 6, 12):
        bits |= np.uint64(1) << ((keys >> np.uint64(shift)) & np.uint64(63))
    return (keys >> np.uint64(18)).astype(np.int64) & (WORDS - 1), bits


def _held(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where the filter surely lacks the key."""
    words, bits = _places(keys)
    return found[words] & bits == bits


def _frequent(leading: Windows, occurrences: int) -> np.ndarray:
    """A filter with the keys of all heads and windows that have enough occurrences, and few others.

    The driver receives at most WORDS rows.
    """
    counted = _hashed(leading).repartition("head").groupBy("head", "last").agg(F.sum("count").alias("count"))
    alike = counted.withColumn("alike", F.sum("count").over(Window.partitionBy("head"))).where(F.col("alike") >= occurrences)

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, last, count = (batch.column(name).to_numpy() for name in ("head", "last", "count"))
            whole = _whole_keys(head, last)[count >= occurrences]
            yield pa.RecordBatch.from_arrays([pa.array(column.view(np.int64)) for column in _places(np.append(np.unique(head).astype(np.int64), whole))], ["word", "bits"])

    words = map_arrow(alike.select("head", "last", "count"), filled, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = np.zeros(WORDS, np.uint64)
    found[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return found


def without_rare(leading: Windows, occurrences: int = OCCURRENCES) -> DataFrame:
    """The windows as (lang, word0, word1, ..., count), where nearly all that are too rare have empty words at their end."""
    longest = leading.longest
    names = [f"word{number}" for number in range(longest)]
    frequent = leading.texts.sparkSession.sparkContext.broadcast(_frequent(leading, occurrences))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            coded = _coded(part, longest)
            head, last = coded.hashes()
            alike = _held(frequent.value, head.astype(np.int64))
            same = alike.copy()
            same[alike] = _held(frequent.value, _whole_keys(head[alike], last[alike]))
            if longest > 2:
                coded.leading[-2][~alike] = coded.end
            coded.leading[-1][~same] = coded.end
            table = pa.table([coded.lang, *coded.leading], ["lang", *names]).group_by(["lang", *names], use_threads=False).aggregate([([], "count_all")])
            shown = [coded.langs.take(table.column("lang")), *(coded.words.take(table.column(name)) for name in names)]
            yield from pa.table([*(column.cast(pa.string()) for column in shown), table.column("count_all")], ["lang", *names, "count"]).to_batches(50_000)

    columns = ", ".join(f"{name} string" for name in ["lang", *names])
    return map_arrow(leading.texts, counted, f"{columns}, count long").groupBy("lang", *names).agg(F.sum("count").alias("count"))


def phrase_counts(leading: Windows, occurrences: int = OCCURRENCES) -> DataFrame:
    """All phrases of up to `longest` words with enough occurrences: (lang, words, count); the empty phrase counts all words."""
    longest = leading.longest
    names = [f"word{number}" for number in range(longest)]
    merged = without_rare(leading, occurrences)
    sums = merged.rollup("lang", *names).agg(F.sum("count").alias("count"), F.grouping_id().alias("level"))
    # Padded windows end in an empty word, and the sum over all languages has size -1.
    words = F.slice(F.array(*names), F.lit(1), F.lit(longest) - F.bit_count("level"))
    phrases = sums.where(F.bit_count("level") <= longest).select("lang", words.alias("words"), "count")
    return phrases.where(~F.array_contains("words", "") & ((F.size("words") == 0) | (F.col("count") >= occurrences)))


#: a * a / (l * r) in whole millionths. The operands have room for 10 ** 15 occurrences.
_SCORE = "1000000BD * (CAST(a AS DECIMAL(15, 0)) * a) div (CAST(l AS DECIMAL(19, 0)) * r)"


def collocations(docs: DataFrame, longest: int = LONGEST, occurrences: int = OCCURRENCES, covered: int = COVERED, **columns: str) -> DataFrame:
    """All phrases of two words and more that stand for themselves: (lang, phrase, a, l, r, n, score).

    n is the number of words in the language. A phrase inside a longer one with
    nearly as many occurrences is left out. `columns` are passed to `windows`.
    """
    counts = stored(phrase_counts(windows(docs, longest, **columns), occurrences))
    part = lambda name: counts.select("lang", F.col("words").alias(f"{name}_words"), F.col("count").alias(name))
    candidates = counts.where("size(words) > 1").withColumnRenamed("count", "a")
    cut = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cut = cut.withColumns({"l_words": F.expr("slice(words, 1, cut)"), "r_words": F.expr("slice(words, cut + 1, size(words) - cut)")})
    cut = cut.join(part("l"), ["lang", "l_words"]).join(part("r"), ["lang", "r_words"])
    cut = cut.withColumn("score", F.expr(_SCORE))
    weakest = cut.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), length -> transform(sequence(1, size(words) - length + 1), first -> slice(words, first, length))))")
    around = candidates.where("size(words) > 2").select("lang", F.explode(inner).alias("words"), F.col("a").alias("longer"))
    around = around.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    alone = weakest.join(around, ["lang", "words"], "left").where(f"longer IS NULL OR 100 * longer < {covered} * a")
    totals = counts.where("size(words) = 0").select("lang", F.col("count").alias("n"))
    return alone.join(F.broadcast(totals), "lang").select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def top_collocations(found: DataFrame, limit: int) -> DataFrame:
    """The first `limit` phrases of each language: highest score first, then most occurrences, then by their bytes."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
