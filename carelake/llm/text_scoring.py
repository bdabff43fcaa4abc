"""Scoring texts with a byte-level context-mixing language model learned from the corpus.

Several predictors, one per context length, keep hashed counts of the bits that followed. Their
predictions are mixed in the logistic domain by weights that depend on the longest context known
and on the bit's place; the weights learn online, one batch after another, and an adaptive map
corrects the mixed probability by how often it came true. Contexts do not cross words, so a
distinct word is scored once for the whole corpus. For each text, mixtures of this model with the
word frequencies compete, and their weights follow the text itself.

Word statistics grow with the corpus and are never held in one place: documents are dealt into
blocks, each block asks for the words it holds, and the words' owners answer each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.arrow_text import byte_grams, hash_words, mixed, sums, text_slices, words
from carelake.llm.language_id import crc_fold
from carelake.llm.links import consecutive
from carelake.workspace import run_dir

#: Text bytes per block of documents.
BLOCK_BYTES = 12 << 20
SLICE = 4 << 20
#: Longest context in bytes.
ORDER = 4
#: Grams per learning step, cells of the adaptive map for each set of weights, and the learning rate.
STEP, CELLS = 4096, 24
RATE = 0.03
GATES = 8 * (ORDER + 2)
#: Shares that the word frequencies may have in a mixture.
SHARES = np.array([0.0, 0.2, 0.5, 0.8, 0.95])


def _pack(**columns: object) -> bytes:
    batch = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _total(tables: list[pa.Table]) -> pa.Table:
    """``word`` and ``n``, summed over tables."""
    total = pa.concat_tables(tables).group_by("word", use_threads=False).aggregate([("n", "sum")])
    return total.rename_columns({"n_sum": "n"}).combine_chunks()


def _slots(grams: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each gram, bit and context length the slot of its counts; and the bits themselves.

    The tables of all context lengths lie one after another; ``sizes`` are their binary logarithms.
    """
    symbol = grams & 0xFF
    place = np.arange(8)
    node = (1 << place) | (symbol[:, None] >> (8 - place))
    slots = np.empty((ORDER + 1, len(grams), 8), np.int64)
    for order in range(ORDER + 1):
        context = (grams >> 8 & ((1 << 8 * order) - 1)) << 3 | order
        slots[order] = mixed((context[:, None] << 8 | node).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - sizes[order])
        slots[order] += sum(1 << size for size in sizes[:order])
    return slots, symbol[:, None] >> (7 - place) & 1


class ContextMixer:
    """Hashed bit counts by context length, gated mixing weights and the adaptive map."""

    def __init__(self, counts: np.ndarray, sizes: list[int]):
        self.counts, self.sizes = counts, sizes  # counts by slot and bit
        self.weights = np.full((GATES, ORDER + 1), 1.2 / (ORDER + 1), np.float32)
        self.slopes = np.zeros((GATES, ORDER + 1))  # squared slopes so far; they shorten the steps
        self.hits = np.zeros((GATES, CELLS, 2))

    def _mix(self, grams: np.ndarray, seen: int) -> tuple[np.ndarray, ...]:
        """``seen``: how often each gram is taken out of the counts first, to learn from unseen bits."""
        slots, bits = _slots(grams, self.sizes)
        inputs = np.empty((ORDER + 1, *bits.shape), np.float32)
        known = np.zeros(bits.shape, np.int64)
        for order in range(ORDER + 1):
            zero, one = self.counts[slots[order]].transpose(2, 0, 1)
            if seen:
                zero, one = np.maximum(zero - (bits == 0), 0), np.maximum(one - bits, 0)
            inputs[order] = np.log((one + 0.05) / (zero + 0.05))
            known[zero + one > 0] = order + 1
        gate = known * 8 + np.arange(8)
        mixed_ = np.clip((self.weights[gate] * inputs.transpose(1, 2, 0)).sum(axis=2), -11, 11)
        return inputs, bits, gate, 1 / (1 + np.exp(-mixed_)), np.clip(mixed_ + CELLS // 2, 0, CELLS - 1).astype(np.int64)

    def learn(self, grams: np.ndarray, times: np.ndarray) -> None:
        """Pass over grams and how often each occurs, updating the weights after every batch."""
        for start in range(0, len(grams), STEP):
            inputs, bits, gate, chance, cell = self._mix(grams[start : start + STEP], 1)
            times_ = np.repeat(times[start : start + STEP, None], 8, axis=1)
            error = ((bits - chance) * times_).ravel()
            for order in range(ORDER + 1):
                slope = np.bincount(gate.ravel(), error * inputs[order].ravel(), GATES)
                self.slopes[:, order] += slope * slope
                self.weights[:, order] += (RATE * slope / np.sqrt(self.slopes[:, order] + 1)).astype(np.float32)
            np.add.at(self.hits, (gate, cell, bits), times_)

    def word_bits(self, found: pa.Array) -> np.ndarray:
        """Bits that each word takes, with the space that ends it."""
        grams, counts = byte_grams(found, ORDER)
        coded = pa.array(grams).dictionary_encode()
        distinct = coded.dictionary.to_numpy()
        cost = np.empty(len(distinct))
        for start in range(0, len(distinct), 4 * STEP):
            _, bits, gate, chance, cell = self._mix(distinct[start : start + 4 * STEP], 0)
            hits = self.hits[gate, cell]
            mapped = (hits[..., 1] + 20 * chance) / (hits.sum(axis=2) + 20)
            chance = np.clip((chance + mapped) / 2, 1e-6, 1 - 1e-6)
            cost[start : start + 4 * STEP] = -np.log2(np.where(bits == 1, chance, 1 - chance)).sum(axis=1)
        return sums(cost[coded.indices.to_numpy()], counts)


def _training_grams(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of the training words in ``batches`` and in how many words each occurs.

    A word counts once however frequent it is, as the model is there for words that are new.
    """
    found, times = [np.empty(0, np.int64)], [np.empty(0)]
    for batch in batches:
        for data in batch.column("words").to_pylist():
            known = _unpack(data)
            known = known.filter(pc.greater(known["n"], 0)).combine_chunks()
            if len(known):
                coded = pa.array(byte_grams(known["word"].chunk(0), ORDER)[0]).dictionary_encode()
                found.append(coded.dictionary.to_numpy())
                times.append(np.bincount(coded.indices.to_numpy()).astype(np.float64))
    grams, place = np.unique(np.concatenate(found), return_inverse=True)
    return grams, np.bincount(place, np.concatenate(times), len(grams))


def learn_mixer(vocabulary: DataFrame) -> ContextMixer:
    """Learn from all training words, given as rows of packed ``words``.

    The counts of all tasks are added up. Each task then learns weights in one online pass over its
    own words, and these are averaged. Each context length's table has room for all contexts that the
    corpus holds, which are runs of at most ``ORDER`` + 1 bytes within words.
    """

    def grams_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, times = _training_grams(batches)
        for start in range(0, len(grams), 16 * STEP):
            yield pa.RecordBatch.from_pydict({"gram": grams[start : start + 16 * STEP], "n": times[start : start + 16 * STEP]})

    grams = vocabulary.mapInArrow(grams_of, "gram long, n double").groupBy("gram").agg(F.sum("n").alias("n"))
    longest = F.lit((1 << 8 * (ORDER + 1)) - 1)
    held = grams.agg(*[F.approx_count_distinct(F.col("gram").bitwiseAND(F.shiftright(longest, 8 * (ORDER - order)))) for order in range(ORDER + 1)]).first()
    sizes = [max(8, math.ceil(math.log2(8 * n + 1))) for n in held]  # a gram has eight contexts, one for each bit

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, bits = _slots(batch.column("gram").to_numpy(), sizes)
            place, at = np.unique(slots * 2 + bits, return_inverse=True)
            n = np.broadcast_to(batch.column("n").to_numpy()[:, None], slots.shape)
            yield pa.RecordBatch.from_pydict({"place": place, "n": np.bincount(at.ravel(), n.ravel(), len(place))})

    counts = np.zeros(2 * sum(1 << size for size in sizes), np.float32)
    counted = grams.mapInArrow(count, "place long, n double").groupBy("place").agg(F.sum("n").cast("float").alias("n")).toArrow()
    counts[counted["place"].to_numpy()] = counted["n"].to_numpy()
    mixer = ContextMixer(counts.reshape(-1, 2), sizes)
    shared = vocabulary.sparkSession.sparkContext.broadcast(mixer)

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ContextMixer(shared.value.counts, sizes)
        grams, times = _training_grams(batches)
        order = np.random.default_rng(0).permutation(len(grams))
        own.learn(grams[order], times[order])
        if len(grams):
            yield pa.RecordBatch.from_pydict({"n": [float(times.sum())], "weights": [own.weights.tobytes()], "hits": [own.hits.tobytes()]})

    learned = vocabulary.mapInArrow(learn, "n double, weights binary, hits binary").collect()  # a few kB per task
    if learned:
        weights = np.array([np.frombuffer(x["weights"], np.float32) for x in learned])
        mixer.weights = np.average(weights, axis=0, weights=[x["n"] for x in learned]).astype(np.float32).reshape(mixer.weights.shape)
        mixer.hits = sum(np.frombuffer(x["hits"]) for x in learned).reshape(mixer.hits.shape)
    return mixer


def score_texts(documents: DataFrame, folder: str) -> DataFrame:
    """Score whole texts, learning from the rows whose ``held_out`` is false.

    ``documents`` has ``doc_id``, ``text`` and ``held_out``. Words are runs of characters other than ASCII
    white space with A-Z lower-cased; every text ends with an end token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score``
    (log10 probability under smoothed token frequencies), ``score`` (under the mixed model) and
    ``bits_per_byte`` of the words and the white space between them. Null and empty texts hold the end
    token alone; repeated rows count each. Without training rows all words are unknown.
    Intermediate tables are written under ``folder``.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    dealt = documents.select("doc_id", "text", "held_out", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).alias("block"))

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in consecutive(batches, "block"):
            tables = []
            for part in text_slices(block.to_batches(), "text", SLICE):
                found, counts = words(part.column("text"))
                coded = found.dictionary_encode()
                train = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), counts)
                n = np.bincount(coded.indices.to_numpy()[train], minlength=len(coded.dictionary))
                tables.append(pa.table({"word": coded.dictionary, "n": n.astype(np.int64)}))
            total = _total(tables)
            if not len(total):
                continue
            owner = (hash_words(total["word"].chunk(0)) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(owner, kind="stable")
            total, edges = total.take(pa.array(order)).combine_chunks(), np.searchsorted(owner[order], np.arange(blocks + 1))
            for shard in np.flatnonzero(np.diff(edges)).tolist():
                own = total.slice(edges[shard], edges[shard + 1] - edges[shard])
                data = _pack(word=own["word"].combine_chunks(), n=own["n"].combine_chunks())
                yield pa.RecordBatch.from_pydict({"block": [block["block"][0].as_py()], "shard": [shard], "words": [data]})

    asked = dealt.repartition("block").sortWithinPartitions("block").mapInArrow(ask, "block long, shard long, words binary")
    asked.write.parquet(f"{folder}/asked")
    asked = spark.read.parquet(f"{folder}/asked").repartition("shard").sortWithinPartitions("shard")

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in consecutive(batches, "shard"):
            total = _total([_unpack(x) for x in shard["words"].to_pylist()])
            n = total["n"].to_numpy()
            data = _pack(word=total["word"].combine_chunks(), n=total["n"].combine_chunks())
            yield pa.RecordBatch.from_pydict({"words": [data], "tokens": [int(n.sum())], "known": [int((n > 0).sum())]})

    asked.mapInArrow(merge, "words binary, tokens long, known long").write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    mixer = spark.sparkContext.broadcast(learn_mixer(vocabulary.select("words")))
    n_words, distinct = (x or 0 for x in vocabulary.agg(F.sum("tokens"), F.sum("known")).first())
    ends = documents.where("NOT held_out").count()
    tokens, kinds = n_words + ends, distinct + (ends > 0)

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in consecutive(batches, "shard"):
            parts = [_unpack(x) for x in shard["words"].to_pylist()]
            total = _total(parts)
            n, bits = total["n"].to_numpy(), mixer.value.word_bits(total["word"].combine_chunks()).astype(np.float32)
            for block, part in zip(shard["block"].to_pylist(), parts, strict=True):
                at = pc.index_in(part["word"], value_set=total["word"]).to_numpy()
                yield pa.RecordBatch.from_pydict({"block": [block], "words": [_pack(word=part["word"].combine_chunks(), n=n[at], bits=bits[at])]})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known = pa.concat_tables([_unpack(x) for x in answers["words"].to_pylist()]).combine_chunks() if len(answers) else None
        scale = tokens + 0.5 * (kinds + 1)
        end = math.log10((ends + 0.5) / scale)
        stop = (ends + 1) / (tokens + 2)
        out = []
        for part in text_slices(texts.to_batches(), "text", SLICE):
            found, counts = words(part.column("text"))
            coded = found.dictionary_encode()
            values = np.zeros((len(coded.dictionary), 3 + len(SHARES)))
            if len(values):
                at = pc.index_in(coded.dictionary, value_set=known["word"]).to_numpy()
                n, bits = known["n"].to_numpy()[at], known["bits"].to_numpy()[at].astype(np.float64)
                values[:, 0], values[:, 1] = np.log10((n + 0.5) / scale), n > 0
                values[:, 2] = pc.binary_length(coded.dictionary).to_numpy() + 1
                mix = SHARES * (n / max(n_words, 1))[:, None] + (1 - SHARES) * np.exp2(-np.minimum(bits, 1000))[:, None]
                values[:, 3:] = np.log(np.maximum(mix, 1e-300) * (1 - stop))
            total = sums(values[coded.indices.to_numpy()], counts)
            # the mixtures start out alike and gain weight by how well they predict this text
            logs = total[:, 3:]
            top = logs.max(axis=1)
            natural = top + np.log(np.exp(logs - top[:, None]).mean(axis=1)) + math.log(stop)
            out.append(pa.table({
                "doc_id": part.column("doc_id"),
                "held_out": part.column("held_out"),
                "n_tokens": pa.array(counts + 1, pa.int64()),
                "n_known": pa.array(total[:, 1].round().astype(np.int64) + (ends > 0)),
                "train_tokens": pa.array(np.full(len(counts), tokens, np.int64)),
                "base_score": pa.array(total[:, 0] + end),
                "score": pa.array(natural / math.log(10)),
                "bits_per_byte": pa.array(-natural / math.log(2) / np.maximum(total[:, 2], 1)),
            }))
        return pa.concat_tables(out)

    answers = asked.mapInArrow(answer, "block long, words binary")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a model learned from four folds of five."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(crc_fold(F.col("doc_id"), 5) == 1, F.lit(False))
    return score_texts(documents.select("doc_id", "text", held_out.alias("held_out")), run_dir(spark, "text_scoring"))
