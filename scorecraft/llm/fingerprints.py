"""Fingerprints of document versions that tell which paragraphs differ.

A fingerprint is an invertible Bloom lookup table of the document's paragraph digests:
each digest is added to one cell in each of three subtables, and a cell keeps a count, the
exclusive or of its digests and that of their checksums. Subtracting the tables of two
versions cancels all paragraphs they share. What is left is peeled: a cell with a single
digest gives it away, and removing it from its other cells uncovers more.

If cells remain that cannot be peeled, the comparison is repeated with a larger table: many
of the first size, each for the digests whose checksums start with the same bits. Those that
fail are split in eight and tried again.

Everything is DataFrame functions on arrays within the document's row. No cell is ever a row
of its own, so neither digests nor cells are shuffled or written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.llm.staging import staged

#: A paragraph is a piece of a line: after so many characters it ends at the next sentence end or at
#: the next word that does not end in a, e, o or s. Such ends depend on the words alone, so they are
#: found again after an edit. Text without any is cut after 200 more characters.
PARAGRAPH = r"[^\n]{1,30}(?:(?<![.!?])(?!(?<=[^ \t\naeos])[ \t])[^\n]){0,200}[.!? \t\n]*|\n+"
#: Digests with signs, and the same with checksums and cells.
DIGESTS = "array<struct<digest:bigint,sign:int>>"
SIGNED = "array<struct<sum:bigint,digest:bigint,sign:int,cells:int>>"
SUBTABLES = 3
#: Cells of each subtable, a power of two.
SMALL = 4
#: Each new attempt tells the parts of a table apart by so many more bits.
BITS = 3


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _runs(values: Column, key: Callable[[Column], Column]) -> Column:
    """A sorted array cut into arrays of neighbours with equal keys."""
    starts = F.filter(F.transform(values, lambda x, i: F.when((i == 0) | (key(x) != key(F.get(values, i - 1))), i)), lambda i: i.isNotNull())
    return _named(starts, lambda at: F.transform(at, lambda i, k: F.slice(values, i + 1, F.coalesce(F.get(at, k + 1), F.size(values)) - i)))


def paragraph_digests(text: Column) -> Column:
    """Digests of all paragraphs, each hashed with its number among equal ones."""
    hashes = F.sort_array(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))
    return F.array_distinct(F.flatten(_named(hashes, lambda s: F.transform(
        _runs(s, lambda x: x), lambda run: F.transform(run, lambda x, i: F.xxhash64(x, i + 1))))))


def _cells_of(digest: Column) -> Column:
    """The cells that a digest belongs to, one of each subtable, as bits of a number."""
    bits = [F.call_function("shiftleft", F.lit(1 << k * SMALL), F.shiftright(digest, 8 * k).bitwiseAND(F.lit(SMALL - 1).cast("long")).cast("int"))
            for k in range(SUBTABLES)]
    return reduce(Column.bitwiseOR, bits)


def signed(digests: Column, sign: int) -> Column:
    """Digests with their checksums, a sign and their cells."""
    return F.transform(digests, lambda d: F.struct(F.xxhash64(d).alias("sum"), d.alias("digest"), F.lit(sign).alias("sign"), _cells_of(d).alias("cells")))


def _cell(n: Column, digests: Column, sums: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), digests.cast("long").alias("digests"), sums.cast("long").alias("sums"))


def _sum(signed_digests: Column, cell: Column | None = None) -> Column:
    """The cell that holds all the digests, or those with the given bit."""
    def add(c: Column, d: Column) -> Column:
        more = _cell(c["n"] + d["sign"], c["digests"].bitwiseXOR(d["digest"]), c["sums"].bitwiseXOR(d["sum"]))
        return more if cell is None else F.when(d["cells"].bitwiseAND(cell) == 0, c).otherwise(more)

    return F.aggregate(signed_digests, _cell(F.lit(0), F.lit(0), F.lit(0)), add)


def table(signed_digests: Column) -> Column:
    """The lookup table of signed digests: count, digests and checksums of every cell."""
    cells = F.array(*[F.lit(1 << cell) for cell in range(SUBTABLES * SMALL)])
    return _named(signed_digests, lambda held: F.transform(cells, lambda cell: _sum(held, cell)))


def _subtracted(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: _cell(x["n"] - y["n"], x["digests"].bitwiseXOR(y["digests"]), x["sums"].bitwiseXOR(y["sums"])))


def _empty(cell: Column) -> Column:
    return (cell["n"] == 0) & (cell["digests"] == 0) & (cell["sums"] == 0)


def _single(cell: Column) -> Column:
    return (F.abs(cell["n"]) == 1) & (cell["sums"] == F.xxhash64(cell["digests"]))


def _taken(cell: Column) -> Column:
    return F.array(F.struct(cell["digests"].alias("digest"), cell["n"].alias("sign")))


def _peeled(cells: Column) -> Column:
    """The digests of a table with their signs, or null if some cells cannot be peeled.

    Every digest that is taken empties a cell for good, so there are no more steps than cells.
    """
    def step(state: Column, _: Column) -> Column:
        return F.when(state["ended"], state).otherwise(_named(F.get(F.filter(state["cells"], _single), F.lit(0)), lambda one: F.when(
            one.isNull(), F.struct(state["cells"].alias("cells"), state["found"].alias("found"), F.lit(True).alias("ended"))).otherwise(F.struct(
                _named(_cells_of(one["digests"]), lambda own: F.transform(state["cells"], lambda c, i: F.when(F.getbit(own, i) == 0, c).otherwise(_cell(
                    c["n"] - one["n"], c["digests"].bitwiseXOR(one["digests"]), c["sums"].bitwiseXOR(one["sums"]))))).alias("cells"),
                F.concat(state["found"], _taken(one)).alias("found"), F.lit(False).alias("ended")))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(SUBTABLES * SMALL)),
                       F.struct(cells.alias("cells"), F.array().cast(DIGESTS).alias("found"), F.lit(False).alias("ended")), step,
                       lambda state: F.when(F.forall(state["cells"], _empty), state["found"]))


def differing_digests(a: Column, b: Column, table_a: Column, table_b: Column) -> Column:
    """The digests that only one of two versions has, with sign 1 if that is a and -1 if it is b.

    The given tables of the versions are subtracted first. Larger ones follow where that
    fails, at first with two to four parts for every digest.
    """
    none = F.array().cast(DIGESTS)

    def compare(run: Column) -> Column:
        # The sum of a part tells whether it has no digest left or one; only others need their cells.
        return _named(_sum(run), lambda all_: F.when(_empty(all_), none).when(_single(all_), _taken(all_)).otherwise(_peeled(table(run))))

    def enlarge(state: Column, attempt: Column) -> Column:
        part = lambda d: F.call_function("shiftrightunsigned", d["sum"], F.greatest(F.lit(0), 64 - state["bits"]))
        tried = F.transform(_runs(state["left"], part), lambda run: _named(compare(run), lambda found: F.struct(
            F.coalesce(found, none).alias("found"), F.when(found.isNull(), run).otherwise(F.array().cast(SIGNED)).alias("left"))))
        return F.when(F.size(state["left"]) == 0, state).otherwise(_named(tried, lambda t: F.struct(
            (state["bits"] + BITS).alias("bits"), F.concat(state["found"], F.flatten(t["found"])).alias("found"), F.flatten(t["left"]).alias("left"))))

    def larger(left: Column) -> Column:
        bits = F.greatest(F.lit(1), F.ceil(F.log2(F.size(left))) + 1).cast("int")
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(64 // BITS)), F.struct(bits.alias("bits"), none.alias("found"), left.alias("left")), enlarge,
            lambda state: F.when(F.size(state["left"]) == 0, state["found"]).otherwise(F.raise_error(F.lit("two paragraphs have the same checksum"))))

    every = F.sort_array(F.concat(signed(a, 1), signed(b, -1)))
    return F.sort_array(F.coalesce(_peeled(_subtracted(table_a, table_b)), _named(every, larger)))


def fingerprint(cells: Column) -> Column:
    """A table as text: count, digests and checksums of every cell in hex.

    With the checksums, two stored tables can be subtracted and peeled.
    """
    wide = lambda value: F.lpad(F.hex(value), 16, "0")
    return F.array_join(F.transform(cells, lambda c: F.concat(F.lpad(F.hex(c["n"]), 8, "0"), wide(c["digests"]), wide(c["sums"]))), "")


def _next_ids(ids: DataFrame) -> DataFrame:
    """doc_id with next_id, the next smaller one; the smallest is followed by the largest."""
    ranged = staged(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "id-ranges")
    parts = ranged.groupBy("part").agg(F.max("doc_id").alias("top"))
    below = parts.select("part", F.coalesce(F.lag("top").over(Window.orderBy("part")), F.max("top").over(Window.partitionBy())).alias("below"))
    inside = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranged.withColumn("next_id", inside).join(below, "part").select("doc_id", "n_chars", F.coalesce("next_id", "below").alias("next_id"))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and say how alike they are.

    ``docs`` has doc_id (unique) and text. In the edited version the last third of the
    characters gives way to as many from the start of the next document, by descending
    doc_id (the first one follows the last). Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next, and the digests of the differing
    paragraphs as edited_difference and next_difference: digest, and sign 1 if only the
    document has it or -1 if only the other text has it. Likeness is twice the
    number of shared paragraphs over the number in both texts; it is 1 for two empty texts.

    Null texts count as empty. Rows without a doc_id are left out, and of rows that share
    one the greatest text stays. Other columns are ignored. A single document is its own
    next one.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    order = _next_ids(rows.groupBy("doc_id").agg(F.max(F.char_length("text").cast("long")).alias("n_chars")))
    # Both joins take the texts by doc_id, so that one shuffle of them serves both.
    texts = rows.groupBy("doc_id").agg(F.max("text").alias("text"))
    following = order.select(F.col("doc_id").alias("before"), "n_chars", F.col("next_id").alias("doc_id")).join(texts, "doc_id").select(
        F.col("before").alias("doc_id"), F.substr("text", F.lit(1), F.floor(F.col("n_chars") / 3).cast("int")).alias("start"),
        paragraph_digests(F.col("text")).alias("next_digests"))
    n_chars = F.char_length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n_chars - third), F.substr("start", F.lit(1), third))
    versions = texts.join(following, "doc_id").select("doc_id", n_chars.cast("long").alias("n_chars"), "text", edited.alias("edited"), "next_digests").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), paragraph_digests(F.col("text")).alias("digests"),
        paragraph_digests(F.col("edited")).alias("edited_digests"), "next_digests")
    tables = versions.select("*", *[table(signed(F.col(d), 1)).alias(t) for d, t in (("digests", "own"), ("edited_digests", "edited"), ("next_digests", "next"))])
    compared = tables.select("*", differing_digests(F.col("digests"), F.col("edited_digests"), F.col("own"), F.col("edited")).alias("edited_difference"),
                             differing_digests(F.col("digests"), F.col("next_digests"), F.col("own"), F.col("next")).alias("next_difference"))
    alike = lambda difference, b: F.coalesce(1 - F.size(difference) / F.nullif(F.size("digests") + F.size(b), F.lit(0)), F.lit(1.0))
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"),
        alike("edited_difference", "edited_digests").alias("near_edited"), alike("next_difference", "next_digests").alias("near_next"),
        "edited_difference", "next_difference")
