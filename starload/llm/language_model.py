"""A hierarchical Pitman-Yor language model, trained and applied as Spark jobs.

A token's context is the word before it.  Each context has a restaurant whose dishes are
words; all of them share one parent restaurant, whose customers are their tables, and
that one draws from the uniform distribution over known words and one unknown word.

Seating is sampled by Gibbs sweeps in blocks: all customers of a word in a context are seated
anew given the tables of all others.  Each sweep joins the pairs of words that were learned
more than once to the figures of both words; a pair learned once has one customer at one
table, so the sweeps leave it alone and it is never stored.  Only the parent's totals pass
through the driver.  The parts of a predictive probability are averaged over the sweeps.

Texts are split into words once and kept as slices of documents.  Words and pairs of words
travel between tasks in packed form: a slice sends each task one row with all the units that
the task counts.  To score its documents, a slice asks the tasks for the counts and tables of
its units and puts the probabilities together.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.llm.texts import read_documents
from starload.session import scratch_folder

STRENGTH = 1.0
# Sweeps before the first that counts, and those that are averaged.
BURN_IN = 1
SAMPLES = 2
# Documents and tokens whose words are gathered together before they are shuffled.
SLICE_DOCS = 8192
SLICE_TOKENS = 1_000_000
READ_DOCS = 100
# Rows whose customers are seated together.
SEATED_ROWS = 200_000
# Characters of text whose words and pairs one task counts, about.
COUNTED_CHARS = 1 << 23
# Packed rows that a worker gets at once.
PACKED_ROWS = 8
# The hash that stands for the context of a word's own count.
NO_CONTEXT = 0
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
MIX_PAIR, MIX_BITS = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


def slices(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Groups of documents: a number, the packed words, and the documents' ids.

    Tokens are the text's words with A-Z in lower case and an end, the empty word, which is
    also the context of the first.  Packed are the hashes of the distinct words, the word of
    each token, and each document's number of tokens and whether it is learned from.
    """
    number = TaskContext.get().partitionId() << 32
    words, sizes, learn, ids, tokens = [], [], [], [], 0

    def grouped():
        coded = pa.chunked_array(words).combine_chunks().dictionary_encode()
        hashes = hashed(["", *coded.dictionary.to_pylist()])
        lengths = np.concatenate(sizes) + 1
        word, is_word = np.zeros(lengths.sum(), "u4"), np.ones(lengths.sum(), bool)
        is_word[np.cumsum(lengths) - 1] = False
        word[is_word] = coded.indices.to_numpy() + 1
        body = packed(hashes, word, lengths.astype("u4"), np.array(learn, "u1"))
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((number, body, ids), schema)], schema=schema)

    for batch in batches:
        for start in range(0, batch.num_rows, READ_DOCS):
            part = batch.slice(start, READ_DOCS)
            split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(part.column("text"), "")))
            found, row = split.flatten(), pc.list_parent_indices(split)
            full = pc.not_equal(found, "")
            words.append(found.filter(full))
            sizes.append(np.bincount(row.filter(full).to_numpy(), minlength=part.num_rows))
            learn += part.column("learn").to_pylist()
            ids += part.column("doc_id").to_pylist()
            tokens += sizes[-1].sum() + part.num_rows
            if len(ids) > SLICE_DOCS - READ_DOCS or tokens >= SLICE_TOKENS:
                yield grouped()
                number += 1
                words, sizes, learn, ids, tokens = [], [], [], [], 0
    if ids:
        yield grouped()


def hashed(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words)).view("i8")


def in_batches(table: pa.Table) -> Iterator[pa.RecordBatch]:
    return iter(table.to_batches(max_chunksize=20_000))


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays of any lengths as one compressed value; first bytes stand together, then second ones and so on."""
    split = [np.ascontiguousarray(a.view("u1").reshape(len(a), a.itemsize).T).reshape(-1).view(a.dtype) for a in arrays]
    lists = [pa.ListArray.from_arrays([0, len(a)], pa.array(a)) for a in split]
    batch = pa.RecordBatch.from_arrays(lists, [str(i) for i in range(len(lists))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> list[np.ndarray]:
    split = [c.chunk(0).values.to_numpy() for c in pa.ipc.open_stream(data).read_all().columns]
    return [np.ascontiguousarray(a.view("u1").reshape(a.itemsize, len(a)).T).reshape(-1).view(a.dtype) for a in split]


def unit_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One unsigned hash for each pair of word hashes."""
    mixed = (context.view("u8") * np.uint64(MIX_PAIR)) ^ word.view("u8")
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(MIX_BITS)
    return mixed ^ (mixed >> np.uint64(32))


def words_of(keys: np.ndarray, context: np.ndarray) -> np.ndarray:
    """The word hashes that have these keys with these contexts."""
    mixed = (keys ^ (keys >> np.uint64(32))) * np.uint64(pow(MIX_BITS, -1, 1 << 64))
    return (mixed ^ (mixed >> np.uint64(32)) ^ (context.view("u8") * np.uint64(MIX_PAIR))).view("i8")


def edges(keys: np.ndarray, tasks: int) -> np.ndarray:
    """Where each task's equal share of the range of hashes starts in sorted keys, and the end."""
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32), np.arange(tasks + 1))


def units_of(hashes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The units of a slice are its distinct pairs and then its words: (pairs, pair of each token, sorted keys of the units, their order).

    A pair is the context's number times the number of words plus the word's.
    """
    words = words.astype("i8")
    pairs, pair = np.unique(np.append([0], words[:-1]) * len(hashes) + words, return_inverse=True)
    context, word = np.divmod(pairs, len(hashes))
    keys = np.append(unit_keys(hashes[context], hashes[word]), unit_keys(np.full(len(hashes), NO_CONTEXT), hashes))
    order = np.argsort(keys)
    return pairs, pair, keys[order], order


def counted_units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per slice: its number, and the sorted keys, tokens learned and context hashes of its units."""
    for batch in batches:
        for place, body in zip(batch.column("slice"), batch.column("body")):
            hashes, words, sizes, learn = unpacked(body.as_py())
            pairs, pair, keys, order = units_of(hashes, words)
            learned = np.repeat(learn, sizes) > 0
            n = np.append(np.bincount(pair[learned], minlength=len(pairs)), np.bincount(words[learned], minlength=len(hashes)))
            contexts = np.append(hashes[pairs // len(hashes)], np.full(len(hashes), NO_CONTEXT))
            yield place.as_py(), keys, n[order].astype("u4"), contexts[order]


def steps(keys: np.ndarray) -> np.ndarray:
    return np.diff(keys, prepend=np.uint64(0))


def count_units(batches: Iterator[pa.RecordBatch], tasks: int) -> Iterator[pa.RecordBatch]:
    """Per slice and task, the words and pairs to learn with their tokens."""
    for _, *units in counted_units(batches):
        keys, n, contexts = (a[units[1] > 0] for a in units)
        ends, bodies = edges(keys, tasks), []
        for i, j in zip(ends, ends[1:]):
            used, index = np.unique(contexts[i:j], return_inverse=True)
            bodies.append(packed(steps(keys[i:j]), n[i:j], used, index.astype("u4")))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(tasks), pa.int32()), pa.array(bodies, pa.binary())], ["task", "body"])


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(context, word, n) of the words learned and the pairs learned more than once."""
    parts = []
    for batch in batches:
        for stepped, n, used, index in map(unpacked, batch.column("body").to_pylist()):
            parts.append((np.cumsum(stepped, dtype="u8"), n, used[index]))
    if sum(len(p[0]) for p in parts):
        keys, n, context = map(np.concatenate, zip(*parts))
        parts.clear()
        order = np.argsort(keys)
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        n, first = np.add.reduceat(n[order].astype("i8"), first), order[first]
        kept = (n > 1) | (context[first] == NO_CONTEXT)
        context, keys = context[first[kept]], keys[first[kept]]
        yield from in_batches(pa.table([context, words_of(keys, context), n[kept]], names=["context", "word", "n"]))


@dataclass
class Totals:
    """Customers and tables of the parent restaurant, the number of words, and the discounts."""

    customers: float
    tables: float
    words: int
    discount: float
    root_discount: float

    @property
    def new(self) -> float:
        """The weight of a new table for any one word in the parent restaurant."""
        return (STRENGTH + self.root_discount * self.tables) / (self.words + 1)

    def root(self, customers: Column | float, tables: Column | float) -> Column | float:
        """The parent's probability of a word with so many customers and tables there."""
        return (customers - self.root_discount * tables + self.new) / (STRENGTH + self.customers)


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng) -> np.ndarray:
    """Tables taken when customers of one dish come in turn; new_table is the weight of opening one.

    The number who come until the next table opens is drawn at once: it is geometric, with a
    chance that is itself beta distributed.
    """
    tables, seated, open_rows = np.ones(len(customers)), np.ones(len(customers)), np.flatnonzero(customers > 1)
    while len(open_rows):
        chance = rng.beta(new_table[open_rows], seated[open_rows] - discount * tables[open_rows])
        seated[open_rows] += rng.geometric(np.maximum(chance, 1e-300))
        open_rows = open_rows[seated[open_rows] <= customers[open_rows]]
        tables[open_rows] += 1
    return tables


def map_rows(rows: DataFrame, seed: int, compute, results: str) -> DataFrame:
    """The columns of `results` that compute(columns, random numbers) gives for groups of rows."""
    schema = StructType.fromDDL(results)

    def computed(group):
        columns = {name: column.to_numpy() for name, column in zip(group[0].schema.names, pa.Table.from_batches(group).columns)}
        rng = np.random.default_rng([seed, int(columns["word"][0]) & (1 << 63) - 1])
        return in_batches(pa.table(compute(columns, rng)).cast(to_arrow_schema(schema)))

    def run(batches):
        group, size = [], 0
        for batch in batches:
            group.append(batch)
            size += batch.num_rows
            if size >= SEATED_ROWS:
                yield from computed(group)
                group, size = [], 0
        if size:
            yield from computed(group)

    return rows.mapInArrow(run, schema)


def stored(rows: DataFrame, purpose: str, folder: str | None = None, batch_rows: int | None = None) -> DataFrame:
    """rows, written and read again; the shuffled files that led to them are removed."""
    spark, folder = rows.sparkSession, folder or scratch_folder(rows.sparkSession, purpose)
    before = {name: spark.conf.get(name) for name in (CLEAN_UP, BATCH_ROWS)}
    spark.conf.set(CLEAN_UP, "true")
    spark.conf.set(BATCH_ROWS, str(batch_rows or before[BATCH_ROWS]))
    try:
        rows.write.parquet(folder)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.parquet(folder)


@contextmanager
def stored_meanwhile(rows: DataFrame, purpose: str, batch_rows: int | None = None) -> Iterator[DataFrame]:
    """rows, written and read again; their files are removed when the block ends."""
    spark, folder = rows.sparkSession, scratch_folder(rows.sparkSession, purpose)
    try:
        yield stored(rows, purpose, folder, batch_rows)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def tables_of_words(pairs: DataFrame) -> DataFrame:
    """Per word, how many fewer tables than customers it has as a context (below) and as a dish (above)."""
    spare = F.col("n") - F.col("tables")
    zero = F.lit(0.0)
    sides = F.array(
        F.struct(F.col("context").alias("word"), spare.alias("below"), zero.alias("above")),
        F.struct(F.col("word"), zero.alias("below"), spare.alias("above")),
    )
    return pairs.select(F.explode(sides).alias("s")).groupBy("s.word").agg(F.sum("s.below").alias("below"), F.sum("s.above").alias("above"))


@dataclass
class Learned:
    """The pairs and the averaged figures of the words learned more than once, and the number of tokens learned."""

    pairs: DataFrame
    figures: DataFrame
    totals: Totals
    tokens: int


def learn(counts: DataFrame) -> Learned:
    """Samples the seating of all customers.

    The figures have, for each word, its customers n and tables `below` as a context, and
    the parent's probability `parent`, both averaged over the sweeps that count.
    """
    words = counts.where(F.col("context") == NO_CONTEXT).select("word", "n")
    pairs = counts.where(F.col("context") != NO_CONTEXT)
    zero = F.lit(0)
    tokens, n_words, single_words = words.agg(F.coalesce(F.sum("n"), zero), F.count("*"), F.count_if(F.col("n") == 1)).first()
    again, twice = pairs.agg(F.coalesce(F.sum("n"), zero), F.count_if(F.col("n") == 2)).first()
    estimate = lambda once, twice: float(np.clip((once + 1) / (once + 2 * twice + 2), 0.1, 0.9))
    discount = estimate(tokens - again, twice)
    frequent = words.where("n > 1")

    def restaurants(seats: DataFrame, earlier: DataFrame, parent: Totals | None, seed: int) -> DataFrame:
        """Tables and customers of each word from the seats of pairs; the parent seats its customers anew."""
        spared = earlier.join(tables_of_words(seats), "word", "left")
        less = lambda c: F.col("n") - F.coalesce(c, F.lit(0.0))
        rows = spared.select("word", "n", "below_sum", "parent_sum", less("below").alias("below"), less("above").alias("above"))
        schema = "word long, n long, below_sum double, parent_sum double, below double, above double, tables double"

        def draw(c, rng):
            tables = np.ones(len(c["word"]))
            if parent:
                tables = seat(np.rint(c["above"]), tables * parent.new, parent.root_discount, rng)
            return c | {"tables": tables}

        return stored(map_rows(rows, seed, draw, schema), "restaurants")

    def totals_of(rest: DataFrame, root_discount: float) -> Totals:
        customers, tables = rest.agg(F.sum("above"), F.sum("tables")).first()
        return Totals((customers or 0.0) + single_words, (tables or 0.0) + single_words, n_words, discount, root_discount)

    start = frequent.withColumns({"below_sum": F.lit(0.0), "parent_sum": F.lit(0.0)})
    rest = restaurants(pairs.withColumn("tables", F.lit(1.0)), start, None, 0)
    once = rest.agg(F.count_if(F.col("above") == 1), F.count_if(F.col("above") == 2)).first()
    totals = totals_of(rest, estimate(once[0] + single_words, once[1]))
    for sweep in range(BURN_IN + SAMPLES):
        parent = totals.root(F.col("above"), F.col("tables"))
        dishes = rest.select("word", parent.alias("parent"))
        weight = (STRENGTH + discount * F.col("below")) * F.col("parent")
        rows = pairs.join(rest.select(F.col("word").alias("context"), "below"), "context").join(dishes, "word")
        draw = lambda c, rng: c | {"tables": seat(c["n"], c["new"], discount, rng)}
        rows = rows.select("context", "word", "n", weight.alias("new"))
        seats = map_rows(rows, sweep, draw, "context long, word long, n long, new double, tables double")
        counted = float(sweep > BURN_IN)
        add = lambda total, now: (F.col(total) + counted * now).alias(total)
        earlier = rest.select("word", "n", add("below_sum", F.col("below")), add("parent_sum", parent))
        rest = restaurants(seats, earlier, totals, sweep)
        totals = totals_of(rest, totals.root_discount)
    parent = totals.root(F.col("above"), F.col("tables"))
    mean = lambda total, last: (F.col(total) + last) / SAMPLES
    figures = rest.select("word", "n", mean("below_sum", F.col("below")).alias("below"), mean("parent_sum", parent).alias("parent"))
    return Learned(pairs, figures, totals, tokens)


def known_units(model: Learned, tasks: int) -> DataFrame:
    """Per task, the keys of units learned more than once with their tables, and the parent's probability of words.

    A word's tables are those that it has as a context.
    """
    discount, figures = model.totals.discount, model.figures
    contexts, dishes = figures.select(F.col("word").alias("context"), "below"), figures.select("word", "parent")
    pairs = model.pairs.join(contexts, "context").join(dishes, "word")
    words = figures.withColumn("context", F.lit(NO_CONTEXT).cast("long"))

    def pack(c, rng):
        tables, parent, pair = c["below"].copy(), c["parent"].copy(), c["context"] != NO_CONTEXT
        new = (STRENGTH + discount * tables[pair]) * parent[pair]
        tables[pair] = sum(seat(c["n"][pair], new, discount, rng) for _ in range(SAMPLES)) / SAMPLES
        parent[pair] = 0
        keys = unit_keys(c["context"], c["word"])
        order = np.argsort(keys)
        columns = keys[order], tables[order].astype("f4"), parent[order].astype("f4")
        ends = edges(columns[0], tasks)
        bodies = [packed(*(a[i:j] for a in columns)) for i, j in zip(ends, ends[1:])]
        return {"task": np.arange(tasks), "body": bodies}

    return map_rows(words.unionByName(pairs), BURN_IN + SAMPLES, pack, "task int, body binary")


def ask(batches: Iterator[pa.RecordBatch], tasks: int) -> Iterator[pa.RecordBatch]:
    """Per slice and task, the keys of words and pairs with the tokens learned."""
    for place, keys, n, _ in counted_units(batches):
        ends = edges(keys, tasks)
        bodies = [packed(steps(keys[i:j]), n[i:j]) for i, j in zip(ends, ends[1:])]
        columns = [pa.array(np.arange(tasks), pa.int32()), pa.array(np.full(tasks, place)), pa.array(bodies, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["task", "slice", "body"])


def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice, the tokens learned, tables and parent's probability of each unit that it asked one task for.

    That probability is left at 0 for pairs and for words learned once or never.
    """
    known, asked = [(np.array([~np.uint64(0)]), np.zeros(1, "f4"), np.zeros(1, "f4"))], []
    for batch in batches:
        for task, place, body in zip(*(batch.column(c).to_pylist() for c in ("task", "slice", "body"))):
            if place is None:
                known.append(unpacked(body))
            else:
                stepped, n = unpacked(body)
                asked.append((task, place, np.cumsum(stepped, dtype="u8"), n))
    if asked:
        tasks, places, keys, n = zip(*asked)
        asked.clear()
        ends = np.cumsum([0, *map(len, keys)])
        units, unit = np.unique(np.concatenate(keys), return_inverse=True)
        del keys
        n = np.bincount(unit, np.concatenate(n), len(units))
        keys, *figures = map(np.concatenate, zip(*known))
        order = np.argsort(keys)
        at = order[np.searchsorted(keys, units, sorter=order)]
        found = keys[at] == units
        tables, parent = (np.where(found, f[at], other).astype("f4") for f, other in zip(figures, (np.minimum(n, 1), 0)))
        n = n.astype("i8")
        for task, place, i, j in zip(tasks, places, ends, ends[1:]):
            part = unit[i:j]
            columns = [pa.array([task], pa.int32()), pa.array([place]), pa.array([packed(n[part], tables[part], parent[part])], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["task", "slice", "body"])


def score_texts(docs: DataFrame, learn_from: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every document's log10 probability under a model of the texts for which `learn_from` holds.

    Columns: key, held_out (not learned from), n_tokens, n_known (tokens seen in learning),
    train_tokens, base_score (words alone with half a count added) and score (this model).  A
    null or empty text is its end token.  Rows with equal keys are scored apart.
    """
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), F.coalesce(learn_from, F.lit(True)).alias("learn"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    tasks = max(2 * docs.sparkSession.sparkContext.defaultParallelism, chars // COUNTED_CHARS)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    coded = StructType.fromDDL(f"slice long, body binary, ids array<{id_type}>")
    groups = stored(texts.mapInArrow(lambda b: slices(b, to_arrow_schema(coded)), coded), "slices")
    bodies = groups.select("slice", "body")

    counted = bodies.mapInArrow(lambda b: count_units(b, tasks), "task int, body binary").repartitionById(tasks, F.col("task"))
    with stored_meanwhile(counted.mapInArrow(add_counts, "context long, word long, n long"), "word-counts", PACKED_ROWS) as counts:
        model = learn(counts)
        known = stored(known_units(model, tasks), "known-units")
    sent = "task int, slice long, body binary"
    asked = bodies.mapInArrow(lambda b: ask(b, tasks), sent).unionByName(known, allowMissingColumns=True)
    answers = stored(asked.repartitionById(tasks, F.col("task")).mapInArrow(answer, sent), "answers", batch_rows=PACKED_ROWS)

    totals, tokens = model.totals, model.tokens
    unknown, once = totals.root(0.0, 0.0), totals.root(1.0, 1.0)
    result = StructType.fromDDL(f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")

    def of_slice(group: pa.Table) -> pa.Table:
        by_task = group.filter(pc.is_valid(group.column("task"))).sort_by("task").column("body").to_pylist()
        of_docs = group.filter(pc.is_null(group.column("task")))
        hashes, words, sizes, learn = unpacked(of_docs.column("body")[0].as_py())
        pairs, pair, _, order = units_of(hashes, words)
        n, tables, parent = (np.empty(len(order)) for _ in range(3))
        for values, sorted_values in zip((n, tables, parent), zip(*map(unpacked, by_task))):
            values[order] = np.concatenate(sorted_values)
        of_pairs, of_words = slice(len(pairs)), slice(len(pairs), None)
        context, word = np.divmod(pairs, len(hashes))
        n_word, parent = n[of_words], np.select([n[of_words] > 1, n[of_words] == 1], [parent[of_words], once], unknown)
        new = (STRENGTH + totals.discount * tables[of_words][context]) * parent[word]
        score = np.log10((n[of_pairs] - totals.discount * tables[of_pairs] + new) / (STRENGTH + n_word[context]))
        base = np.log10((n_word + 0.5) / (tokens + 0.5 * (totals.words + 1)))

        starts = np.cumsum(sizes, dtype="i8") - sizes
        known, base, score = (np.add.reduceat(v, starts) for v in ((n_word > 0)[words].astype("i8"), base[words], score[pair]))
        columns = of_docs.column("ids")[0].as_py(), learn == 0, sizes, known, np.full(len(sizes), tokens), base, score
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, to_arrow_schema(result))], schema=to_arrow_schema(result))

    return groups.unionByName(answers, allowMissingColumns=True).groupBy("slice").applyInArrow(of_slice, result).withColumnRenamed("doc_id", key)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability; a fifth of the documents is held out from learning."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    return score_texts(read_documents(spark, folder), learn)
