"""Phrases whose words stand together more often than apart, from exact counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.llm.common import checkpointed, table

#: Words of the longest phrases, and how often a phrase must occur.
MOST_WORDS = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one has at least this percentage of its occurrences.
ABSORBED_PERCENT = 80
#: Phrases returned for each language.
TOP = 2000

#: Bits of the table of frequent pairs that all tasks get, 8 MB at any input size.
PAIR_BITS = 1 << 26
#: Different phrases that a task counts before it passes them on.
HELD = 1_000_000

#: Marks that end a piece of text become full stops; A to Z become lower case.
_MARKS = bytes(46 if c in b".,;:!?\n\x0b\x0c\r" else c for c in bytes(range(256)).lower())

_COUNTS = "lang string, phrase binary, words int, n long"


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text"), strict=True):
            yield lang.as_py(), text.as_py().translate(_MARKS)


def _rows(counts: dict[tuple[str, int], Counter]) -> Iterator[pa.RecordBatch]:
    for (lang, words), found in counts.items():
        phrases = pa.array(found.keys(), pa.binary())
        n = pa.array(found.values(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), phrases, pa.array([words] * len(n), pa.int32()), n], ["lang", "phrase", "words", "n"])


def _words_and_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs of words in parts of the texts; the empty phrase counts all words."""
    counts: dict[tuple[str, int], Counter] = defaultdict(Counter)
    held = 0
    for lang, text in _texts(batches):
        pieces = [piece.split() for piece in text.split(b".")]
        pairs = counts[lang, 2]
        held -= len(pairs)
        for words in pieces:
            pairs.update(map(b" ".join, zip(words, words[1:])))
        held += len(pairs)
        counts[lang, 1].update(chain.from_iterable(pieces))
        counts[lang, 0][b""] += sum(map(len, pieces))
        if held > HELD:
            yield from _rows(counts)
            counts.clear()
            held = 0
    yield from _rows(counts)


def _longer_phrases(frequent: np.ndarray):
    """Counts of phrases of three and more words whose pairs all may be frequent."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int], Counter] = defaultdict(Counter)
        for lang, text in _texts(batches):
            words = text.replace(b".", b" . ").split()
            pairs = list(map(b" ".join, zip(words, words[1:])))
            code = np.fromiter(map(crc32, pairs, repeat(crc32(f"{lang} ".encode()))), np.uint32, len(pairs)) % (8 * len(frequent))
            good = frequent[code >> 3] >> (code & 7).astype(np.uint8) & 1
            run = good
            for n in range(3, MOST_WORDS + 1):
                run = run[:-1] & good[n - 2 :]
                phrases = (b" ".join(words[i : i + n]) for i in np.flatnonzero(run).tolist())
                counts[lang, n].update(p for p in phrases if b"." not in p)
            if sum(map(len, counts.values())) > HELD:
                yield from _rows(counts)
                counts.clear()
        yield from _rows(counts)

    return count


def _summed(parts: DataFrame, least: int) -> DataFrame:
    total = parts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return total.where((F.col("n") >= least) | (F.col("words") == 0)).withColumn("phrase", F.col("phrase").cast("string"))


def _pair_bits(pairs: DataFrame) -> np.ndarray:
    """A bit for the checksum of each pair; at most ``PAIR_BITS`` bits reach the driver."""
    code = F.crc32(F.concat("lang", F.lit(" "), "phrase").cast("binary")) % PAIR_BITS
    word = F.shiftright(code, 5)
    bits = pairs.groupBy(word.alias("at")).agg(F.bit_or(F.pow(F.lit(2), code % 32).cast("long")).alias("bits")).toArrow()
    out = np.zeros(PAIR_BITS // 32, "<u4")
    out[bits["at"].to_numpy()] = bits["bits"].to_numpy().astype("<u4")
    return out.view(np.uint8)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """How often each phrase of up to ``MOST_WORDS`` words occurs in each language, if at least ``least`` times.

    Returns ``lang``, ``phrase``, ``words`` and ``n``; the row of no words counts all words of the
    language. A first pass counts words and pairs. No phrase is more frequent than a pair within it,
    so the second pass counts longer phrases only where all pairs are frequent. It knows these from a
    table of checksums: pairs that share one with a frequent pair cost time but change no count.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    short = checkpointed(_summed(texts.mapInArrow(_words_and_pairs, _COUNTS), least))
    frequent = docs.sparkSession.sparkContext.broadcast(_pair_bits(short.where("words = 2")))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _longer_phrases(frequent.value)(batches)

    return short.unionByName(checkpointed(_summed(texts.mapInArrow(count, _COUNTS), least)))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, absorbed_percent: int = ABSORBED_PERCENT, top: int = TOP) -> DataFrame:
    """The phrases of each language whose words keep together most, best first.

    Texts are lower-cased (A to Z) and split into pieces at ``.,;:!?`` and line ends, and these into
    words at spaces and tabs. A phrase of two or more words with ``a`` occurrences is cut after each
    word; ``l`` and ``r`` are the occurrences of the two parts, and the cut with the lowest score
    ``floor(2000000 * a / (l + r))`` counts, the first one on ties. A phrase goes if a longer one around
    it has at least ``absorbed_percent`` of its occurrences.

    ``docs`` needs ``text`` (null: empty) and ``lang`` (null: ``und``); repeated rows count again. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``. Ties are
    broken by ``a``, then by the phrase.

    The counts are joined as sorted streams: each cut meets the counts in the order of its first
    part, then in the order of its second. A phrase's extensions by a word are the cuts that part
    one word, at either end; longer ones are never more frequent.
    """
    counts = checkpointed(phrase_counts(docs, least))
    sizes = F.expr("sequence(1, words - 1)")
    cuts = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(sizes).alias("k"))
    left = F.expr("substring_index(phrase, ' ', k)")
    right = F.expr("substring_index(phrase, ' ', k - words)")
    cuts = cuts.select("*", left.alias("left"), right.alias("right"))
    by_left = counts.selectExpr("lang", "phrase as left", "n as l").hint("merge")
    by_right = counts.selectExpr("lang", "phrase as right", "n as r").hint("merge")
    cuts = checkpointed(cuts.join(by_left, ["lang", "left"]).join(by_right, ["lang", "right"]))

    score = F.expr("cast(a as decimal(28, 0)) * 2000000 div (cast(l as decimal(28, 0)) + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    around = cuts.where("words > 2 and k = words - 1").selectExpr("lang", "left as phrase", "a as longer")
    around = around.unionByName(cuts.where("words > 2 and k = 1").selectExpr("lang", "right as phrase", "a as longer"))
    longest = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")).hint("merge")
    absorbed = F.col("longer").cast("decimal(28, 0)") * 100 >= F.col("a").cast("decimal(28, 0)") * absorbed_percent
    kept = best.join(longest, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    some = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    words = counts.where("words = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of all documents of a data folder."""
    return collocations(table(spark, data_dir, "documents"))
