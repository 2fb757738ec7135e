"""SentencePiece encoding and decoding, with the encoding lattice built from DataFrame operations.

Each word's substrings are exploded and joined to the piece table. The matches form the lattice edges. They
are grouped by word, and a higher-order ``aggregate`` runs Viterbi over them: it keeps the best edge into each
position and then backtracks from the end. For a unigram model, the best edge has the highest total score.
For a BPE model, it is the edge that would remain after all merges, which can be derived from the best edges
into earlier positions. In both cases the ids match those of the SentencePiece library.

The most frequent words in the corpus are encoded once and broadcast. The remaining words are partitioned
and encoded per document, so no join has a hot key.
"""

import base64
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    get,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from starsift.functions.expressions import ColumnOrName, evaluate_once, nested_literal
from starsift.llm.piece_model import PieceModel
from starsift.llm.tasks import (
    broadcast_table,
    get_shuffle_partitions,
    temp_column_name,
    stored,
    text,
    make_text_udf,
    expand_struct,
)
from starsift.llm.vocabulary import (
    MAX_VOCABULARY_SIZE,
    most_frequent_words,
    word_counts,
)
from starsift.llm.words import StringIndex, to_list_array, lengths_to_offsets

# A lattice is about 100 times the size of its word, so a task that exceeds this limit may spill.
_WORD_BYTES_PER_TASK = 2**18
# An edge packs (end position, length, piece id) into one long, which is far cheaper to collect and sort than a struct.
_LENGTH_BITS, _ID_BITS = 16, 31


def encode(
    docs: DataFrame, model: PieceModel, max_common_words: int = MAX_VOCABULARY_SIZE
) -> DataFrame:
    """Add ``ids``, the piece ids of each full text. A null text gives null, and an empty text an empty array.

    ``max_common_words`` limits the broadcast size and does not affect the ids. Duplicate rows get the same ids.
    The ids can differ from the library's only within an unbroken run of over 1,024 bytes, and they still
    decode to the same text.
    """
    spark = docs.sparkSession
    splitter = model.splitter()
    pieces = stored(
        spark.createDataFrame(model.table.select(["piece", "id"])), "pieces"
    )
    counts_df = word_counts(docs, lambda texts: splitter.split(texts)[0])
    common_df = stored(most_frequent_words(counts_df, max_common_words), "common")
    total_bytes = coalesce(F.sum(length("word") * col("n")), lit(0))
    rare_bytes = (
        counts_df.agg(total_bytes).first()[0] - common_df.agg(total_bytes).first()[0]
    )
    common_bytes = common_df.agg(F.sum(length("word"))).first()[0] or 0

    def compute_num_partitions(word_bytes: int) -> int:
        shuffle_partitions = get_shuffle_partitions(spark)
        return min(
            max(word_bytes // _WORD_BYTES_PER_TASK, shuffle_partitions),
            8 * shuffle_partitions,
        )

    common_df = common_df.selectExpr("string(word) AS word").repartition(
        compute_num_partitions(common_bytes), "word"
    )
    vocab_broadcast = broadcast_table(
        segment_words(common_df, ["word"], pieces, model), _build_word_index
    )
    unknown_id = model.unknown_id

    def find_rare_words(texts: pa.Array) -> list[pa.Array]:
        words, offsets = splitter.split(texts)
        dict_encoded = words.dictionary_encode()
        word_indices = dict_encoded.indices.to_numpy()
        rare_positions = np.flatnonzero(
            (vocab_broadcast.value[0].find(dict_encoded.dictionary) < 0)[word_indices]
        )
        row_indices = np.searchsorted(offsets, rare_positions, side="right") - 1
        row_indices, word_indices = np.divmod(
            np.unique(row_indices << 32 | word_indices[rare_positions]), 2**32
        )
        return [
            to_list_array(
                np.searchsorted(row_indices, np.arange(len(offsets))),
                dict_encoded.dictionary.take(word_indices),
            )
        ]

    def lookup_piece_ids(
        texts: pa.Array, encoded_rare_words: pa.Array
    ) -> list[pa.Array]:
        (common_index, common_ids), rare_entries = (
            vocab_broadcast.value,
            encoded_rare_words.flatten(),
        )
        words, offsets = splitter.split(texts)
        dict_encoded = words.dictionary_encode()
        common_positions = common_index.find(dict_encoded.dictionary)
        rare_positions = pc.index_in(
            dict_encoded.dictionary, rare_entries.field("word").cast(pa.large_binary())
        )
        ids_per_distinct_word = pc.coalesce(
            common_ids.take(pa.array(common_positions, mask=common_positions < 0)),
            rare_entries.field("ids").take(rare_positions).cast(common_ids.type),
        )
        ids_per_word = ids_per_distinct_word.take(dict_encoded.indices)
        ids = ids_per_word.flatten().to_numpy()
        offsets = lengths_to_offsets(ids_per_word.value_lengths().to_numpy())[offsets]
        # Collapse consecutive unknown characters into a single unknown piece.
        unknown_positions = np.flatnonzero(ids == unknown_id)
        repeat_positions = np.setdiff1d(
            unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
        )
        offsets = (offsets - np.searchsorted(repeat_positions, offsets)).astype(
            np.int32
        )
        return [
            pa.ListArray.from_arrays(
                offsets, np.delete(ids, repeat_positions), mask=texts.is_null()
            )
        ]

    # Hash collisions are harmless: rows with the same join key just share one rare-word lookup list.
    key_col = temp_column_name()
    encoded_col = temp_column_name()
    keyed_df = docs.withColumn(key_col, xxhash64("doc_id", text()))
    rare_df = keyed_df.select(
        key_col,
        make_text_udf(find_rare_words, "words array<string>")(text())["words"].alias(
            "words"
        ),
    )
    rare_df = (
        rare_df.repartition(compute_num_partitions(rare_bytes), key_col)
        .distinct()
        .select(key_col, explode(concat("words")).alias("word"))
    )
    rare_by_doc = segment_words(rare_df, [key_col, "word"], pieces, model).groupBy(
        key_col
    )
    rare_by_doc = rare_by_doc.agg(
        collect_list(struct("word", "ids")).alias(encoded_col)
    )
    joined_df = keyed_df.join(rare_by_doc.hint("shuffle_hash"), key_col, "left")
    return expand_struct(
        joined_df,
        make_text_udf(lookup_piece_ids, "ids array<int>")(text(), encoded_col),
    ).drop(key_col, encoded_col)


def decode(ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. A null array decodes to null.

    Control pieces and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes become U+FFFD. As in the
    library, U+2581 characters in the original text decode to spaces.
    """
    base64_surfaces = [base64.b64encode(surface).decode() for surface in model.surfaces]
    surfaces = nested_literal(base64_surfaces, "array<binary>").cast("array<string>")
    decoded = make_valid_utf8(
        array_join(transform(ids, lambda piece_id: get(surfaces, piece_id)), "")
    )
    if not model.prefix:
        return decoded
    return evaluate_once(
        decoded,
        lambda value: when(
            value.startswith(model.prefix), substr(value, lit(2))
        ).otherwise(value),
    )


def segment_words(
    words: DataFrame, key_cols: Sequence[str], pieces: DataFrame, model: PieceModel
) -> DataFrame:
    """Return ``key_cols``, which must include ``word``, with the ``ids`` of the best path through each word's lattice.

    If the input is partitioned by a subset of ``key_cols``, the edges are never shuffled. Grouping first by a
    monotonically increasing id keeps the sort cheap, since each word's edges are generated contiguously.
    """
    indexed_df = words.withColumn("number", monotonically_increasing_id())
    substrings = (
        indexed_df.selectExpr("*", "explode(sequence(1, length(word))) AS stop")
        .selectExpr(
            "*", f"explode(sequence(1, least(stop, {model.longest}))) AS length"
        )
        .selectExpr("*", "substr(word, stop - length + 1, length) AS piece")
    )
    # Keep out-of-vocabulary characters as unknown-piece edges so that every position is reachable.
    matches = substrings.join(broadcast(pieces), "piece", "left").filter(
        "id IS NOT NULL OR length = 1"
    )
    edge_expr = f"shiftleft(shiftleft(bigint(stop), {_LENGTH_BITS}) + length, {_ID_BITS}) + coalesce(id, {model.unknown_id})"
    edges = matches.selectExpr("number", *key_cols, f"{edge_expr} AS edge")
    lattices = edges.groupBy("number", *key_cols).agg(
        sort_array(collect_list("edge")).alias("edges")
    )
    find_best_edges = _best_bpe_edges if model.is_bpe else _best_unigram_edges
    # Use a scalar subquery, as a literal would be printed in full in every plan description the session retains.
    # The column is referenced only once, so Spark reads it in place without copying it into each row.
    lattices = lattices.withColumn(
        "by_id", words.sparkSession.createDataFrame(_build_piece_lookup(model)).scalar()
    )
    return lattices.select(
        *key_cols,
        _backtrack_piece_ids(evaluate_once("by_id", find_best_edges), model).alias(
            "ids"
        ),
    )


def _build_word_index(known: pa.Table) -> tuple[StringIndex, pa.Array]:
    return StringIndex(known["word"].combine_chunks()), known["ids"].combine_chunks()


def _edge_end(edge: Column) -> Column:
    return shiftright(edge, _LENGTH_BITS + _ID_BITS)


def _edge_length(edge: Column) -> Column:
    return shiftright(edge, _ID_BITS).bitwiseAND(2**_LENGTH_BITS - 1)


def _id(edge: Column) -> Column:
    return edge.bitwiseAND(2**_ID_BITS - 1)


def _build_piece_lookup(model: PieceModel) -> pa.Table:
    """Build a one-row table with a struct of the piece scores or merge rules, as arrays indexed by piece id."""
    arrays = {}
    for column in model.table.drop_columns(["piece", "id"]).column_names:
        values = np.full(
            len(model.surfaces), -1 if model.is_bpe else model.unknown_score
        )
        values[model.table["id"].to_numpy()] = model.table[column].to_numpy()
        arrays[column] = [values]
    return pa.table({"by_id": pa.record_batch(arrays).to_struct_array()})


def _viterbi(
    entry_type: str,
    make_entry: Callable[[Column, Column], Column],
    is_better: Callable[[Column, Column], Column],
) -> Column:
    """Aggregate ``edges`` into one entry per position for its best incoming edge, ordered from last to first.

    Edges are sorted by end position and length, so each position starts with its single-character edge, which
    a longer edge replaces if ``is_better`` holds. ``best[n]`` is then the entry for the position ``n``
    characters before the current one.
    """

    def update_best(best: Column, edge: Column) -> Column:
        on_new_position = when(
            _edge_length(edge) == 1, array_prepend(best, make_entry(best, edge))
        )
        replaced = array_prepend(F.slice(best, 2, size(best)), make_entry(best, edge))
        return on_new_position.when(is_better(best, edge), replaced).otherwise(best)

    return aggregate("edges", array().cast(f"array<{entry_type}>"), update_best)


def _best_bpe_edges(by_id: Column) -> Column:
    """Find the best edges for a BPE model.

    A piece is selected if its tail is the current best edge into its end position, and the best edge
    before the tail leaves its head available to merge.
    """
    tail_length, rank, min_rank, max_rank = (
        by_id[column] for column in ("tail", "place", "first", "last")
    )

    def is_better(best: Column, edge: Column) -> Column:
        piece_id = _id(edge)
        previous_rank = rank[_id(best[tail_length[piece_id]])]
        return (
            (tail_length[piece_id] == _edge_length(best[0]))
            & (previous_rank >= min_rank[piece_id])
            & (previous_rank <= max_rank[piece_id])
        )

    return _viterbi("long", lambda _, edge: edge, is_better)


def _best_unigram_edges(by_id: Column) -> Column:
    """Find the best edges for a unigram model by highest total score, breaking ties in favour of the longer piece."""
    scores = by_id["score"]

    def total_score(best: Column, edge: Column) -> Column:
        start_index = (
            when(_edge_length(edge) > 1, _edge_length(edge)).otherwise(0).cast("int")
        )
        return coalesce(get(best, start_index)["total"], lit(0)) + scores[_id(edge)]

    def make_entry(best: Column, edge: Column) -> Column:
        return struct(edge.alias("edge"), total_score(best, edge).alias("total"))

    def is_better(best: Column, edge: Column) -> Column:
        return total_score(best, edge) >= best[0]["total"]

    return _viterbi("struct<edge: long, total: double>", make_entry, is_better)["edge"]


def _backtrack_piece_ids(best_edges: Column, model: PieceModel) -> Column:
    """Backtrack along the best edges from the end of the word. Unknown characters use byte fallback if available."""

    def encode_unknown(character: Column) -> Column:
        if len(model.byte_ids) < 256:
            return array(lit(model.unknown_id))
        byte_to_id = nested_literal(
            [model.byte_ids[value] for value in range(256)], "array<int>"
        )
        hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
        return transform(
            hex_bytes, lambda hex_byte: byte_to_id[conv(hex_byte, 16, 10).cast("int")]
        )

    def extend_path(path: Column, edge: Column) -> Column:
        character = substr("word", _edge_end(edge).cast("int"), lit(1))
        ids = when(
            _id(edge) == model.unknown_id,
            concat(encode_unknown(character), path["ids"]),
        )
        ids = ids.otherwise(array_prepend(path["ids"], _id(edge).cast("int")))
        extended_path = struct(
            (_edge_end(edge) - _edge_length(edge)).alias("start"), ids.alias("ids")
        )
        return when(_edge_end(edge) == path["start"], extended_path).otherwise(path)

    empty_path = struct(
        length("word").cast("long").alias("start"),
        array().cast("array<int>").alias("ids"),
    )
    return aggregate(best_edges, empty_path, extend_path)["ids"]
