"""Detect faults in chat transcripts and repair their role order with minimum-cost edits.

Rows are grouped into *segments* of bounded size, and only one symbol per row is passed to the block tables in
:mod:`halfstar.llm.edit_tables`. Nearly every conversation fits in one segment. Longer ones are range-sorted and split
into several. Each segment is first summarized as a transition over all cost vectors and states. Composing these
summaries gives each segment its boundary states, so all can be repaired in parallel with the same result as unsplit.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    Columns,
    binary_array,
    broadcast,
    flatten_to_bytes,
    list_array,
    map_groups,
    with_computed_columns,
)
from halfstar.llm.edit_tables import (
    ASSISTANT,
    DOOMED,
    OTHER,
    START,
    STATES,
    SYSTEM,
    TRUNCATED,
    USER,
    EditCosts,
    EditTables,
)
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.rows import add_row_numbers
from halfstar.sources.scratch import stage

# Approximate number of slots per segment. A row takes one slot, plus one per BYTES_PER_SLOT bytes of text.
SEGMENT_CAPACITY = 4096
BYTES_PER_SLOT = 1024
SYMBOLS_PER_SLICE = 64 * 1024

FAULTS = ("blank", "duplicate", "truncated")
WHITESPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_PAIRS = "('su', 'ua', 'au')"
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

ORDER = ("turn", "role", "text")
SEGMENT_WINDOW_SQL = "OVER (PARTITION BY chain ORDER BY segment)"
EDIT_SCRIPT_SCHEMA = (
    "cost BIGINT, edits ARRAY<STRUCT<letter: STRING, row: INT, role: STRING>>"
)
# The turns of a segment after its edits are applied.
REPAIRED_TURNS_SQL = """transform(filter(edits, edit -> edit.letter != 'D'), edit -> named_struct(
    'role', if(edit.letter = 'K', rows[edit.row].role, edit.role), 'text', coalesce(get(rows, edit.row).text, ''),
    'edit', edit.letter, 'source_turn', get(rows, edit.row).turn))"""


@dataclass(frozen=True)
class RepairResult:
    """Segments with their ``rows`` and ``edits``, for unsplit (``whole``) and split (``cut``) conversations."""

    whole: DataFrame
    cut: DataFrame | None

    def conversations(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, ``turn`` (0-based), ``role``, ``text``, ``edit`` and ``source_turn``."""
        repaired = self.whole.selectExpr(
            "conv_id", "0L AS first", f"{REPAIRED_TURNS_SQL} AS written"
        )
        if self.cut is not None:
            segments = self.cut.selectExpr(
                "conv_id", "chain", "segment", f"{REPAIRED_TURNS_SQL} AS written"
            )
            sizes = segments.selectExpr("chain", "segment", "size(written) AS size")
            offsets = sizes.selectExpr(
                "chain", "segment", f"sum(size) {SEGMENT_WINDOW_SQL} - size AS first"
            )
            repaired = repaired.union(
                segments.join(offsets, ["chain", "segment"]).select(*repaired.columns)
            )
        turns = repaired.selectExpr(
            "conv_id", "first", "posexplode(written) AS (no, row)"
        )
        return turns.selectExpr("conv_id", "first + no AS turn", "row.*")

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return one row per conversation, plus a zero-count row for each ``conv_id`` in ``expected`` with no rows.

        The report counts ``gaps`` in the turn numbers (null on 64-bit overflow), rows with each fault and ``illegal``
        role transitions. It also has the ``cost``, the edit codes as ``audit``, and a hash of the repaired conversation.
        """
        totals = _summarize_segments(self.whole).withColumn(
            "repaired_sha256", F.sha2("transcript", 256)
        )
        if self.cut is not None:
            totals = totals.unionByName(
                _merge_segment_summaries(_summarize_segments(self.cut)),
                allowMissingColumns=True,
            )
        gaps_sql = "if(low IS NULL, 0, try_cast(CAST(high AS DECIMAL(20)) - low + 1 - turns AS BIGINT)) AS gaps"
        count_cols = (*FAULTS, "illegal", "cost")
        report = totals.selectExpr(
            "conv_id", gaps_sql, *count_cols, "audit", "repaired_sha256"
        )
        if expected is None:
            return report
        report, _ = stage(report)
        missing_ids = (
            expected.select("conv_id").distinct().exceptAll(report.select("conv_id"))
        )
        return report.union(
            missing_ids.selectExpr(
                "conv_id", "0L", *["0L"] * len(count_cols), "''", "sha2('', 256)"
            )
        )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_places: int = SEGMENT_CAPACITY,
) -> RepairResult:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into valid conversations with minimum-cost edits.

    Each row is kept (K), assigned a new role (R) or deleted (D), and empty turns can be inserted (I). Roles are
    identified by their first letter. A row's fault is the first that applies: *blank* (only whitespace), *duplicate*
    (same role and text as an earlier row) or *truncated* (does not end in ``.``, ``!`` or ``?``). Blank and duplicate
    rows are always deleted. Ties between equal-cost edit scripts are broken lexicographically by edit code.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as empty, and rows
    with a null ID form one conversation. Repeated rows count as duplicates. Texts and conversations of any length are
    processed in full, empty input gives empty output, and other columns are ignored.
    """
    rows = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    tables = broadcast(turns.sparkSession, EditTables(costs))
    sizes = rows.groupBy("conv_id").agg(
        F.expr("count(1) AS size"),
        F.expr(f"sum(1 + octet_length(text) / {BYTES_PER_SLOT}) AS places"),
    )
    oversized = sizes.filter(f"places > {segment_places} AND size > 1").selectExpr(
        "conv_id",
        "monotonically_increasing_id() AS chain",
        f"ceil(size * {segment_places} / places) AS step",
    )
    oversized = LookupTable.stage(oversized, "conv_id")
    if not oversized.stats["rows"]:
        return RepairResult(
            _solve_segments(_build_unsplit_segments(rows), tables), None
        )
    unsplit_segments = _build_unsplit_segments(lookup(rows, oversized, how="left_anti"))
    split_segments = _with_boundary_states(
        _split_into_segments(lookup(rows, oversized, how="inner")), tables
    )
    return RepairResult(
        _solve_segments(unsplit_segments, tables),
        stage(_solve_segments(split_segments, tables)).frame,
    )


def _build_unsplit_segments(rows: DataFrame) -> DataFrame:
    is_duplicate = F.expr(
        "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1"
    )
    segments = _aggregate_segments(
        rows.repartition("conv_id").withColumn("again", is_duplicate), "conv_id"
    )
    return segments.selectExpr(
        "*", f"{START} AS entering", "0 AS following", "true AS closing"
    )


def _split_into_segments(rows: DataFrame) -> DataFrame:
    # Identical rows are interchangeable; the source partition ID lets range partitioning spread them out.
    numbered = add_row_numbers(
        rows.withColumn("source", F.spark_partition_id()), ["chain", *ORDER, "source"]
    )
    hashed = numbered.withColumn("digest", F.unhex(F.sha2("text", 256)))
    keys = ("chain", "role", "digest")
    duplicates = (
        hashed.groupBy(*keys)
        .agg(F.min("nr").alias("first"), F.max("nr").alias("last"))
        .filter("first < last")
    )
    flagged = lookup(hashed, LookupTable.stage(duplicates, *keys)).selectExpr(
        "*", "nr > first again", "nr DIV step segment"
    )
    return stage(_aggregate_segments(flagged, "conv_id", "chain", "segment")).frame


def _aggregate_segments(rows: DataFrame, *keys: str) -> DataFrame:
    """Return one row per segment, with its sorted ``rows`` and their one-byte encodings as ``symbols``."""
    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    fault_conditions = (
        last_char == "",
        F.col("again"),
        ~last_char.isin(*SENTENCE_TERMINATORS),
    )
    fault = F.coalesce(*map(F.when, fault_conditions, FAULTS)).alias("fault")
    segments = rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*ORDER, fault))).alias("rows")
    )
    role_sql = f"decode(left(row.role, 1), 's', {SYSTEM}, 'u', {USER}, 'a', {ASSISTANT}, {OTHER})"
    symbol_sql = f"decode(row.fault, NULL, {role_sql}, 'truncated', {role_sql} + {TRUNCATED}, {DOOMED})"
    return segments.selectExpr(
        "*", f"array_join(transform(rows, row -> char({symbol_sql})), '') AS symbols"
    )


def _with_boundary_states(segments: DataFrame, tables: Broadcast) -> DataFrame:
    """Add boundary states to the segments of split conversations. Only their summaries are gathered in one task."""

    def summarize(symbols: pa.Array) -> Columns:
        summaries = [
            tables.value.summary(np.frombuffer(segment.as_buffer(), np.uint8))
            for segment in symbols
        ]
        return [vectors for vectors, _ in summaries], [
            states.ravel() for _, states in summaries
        ]

    projected = segments.select("chain", "segment", "symbols")
    summaries = with_computed_columns(
        projected, "symbols", summarize, "vectors ARRAY<INT>, states ARRAY<TINYINT>"
    )
    schema = (
        "chain BIGINT, segment BIGINT, entering INT, following INT, closing BOOLEAN"
    )
    boundary_states = map_groups(
        summaries.drop("symbols"),
        "chain",
        _compute_boundary_states,
        schema,
        order=["segment"],
    )
    return segments.join(boundary_states, ["chain", "segment"])


def _compute_boundary_states(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    summaries = pa.concat_batches(list(batches))
    num_segments = len(summaries)
    vectors = summaries["vectors"].flatten().to_numpy().reshape(num_segments, -1)
    states = (
        summaries["states"].flatten().to_numpy().reshape(num_segments, -1, len(STATES))
    )
    entry_states = np.full(num_segments, START)
    suffix_vectors = np.zeros(num_segments, int)
    for i in range(num_segments - 1, 0, -1):
        suffix_vectors[i - 1] = vectors[i, suffix_vectors[i]]
    for i in range(num_segments - 1):
        entry_states[i + 1] = states[i, suffix_vectors[i], entry_states[i]]
    yield summaries["chain"], summaries[
        "segment"
    ], entry_states, suffix_vectors, np.arange(num_segments) == num_segments - 1


def _solve_segments(segments: DataFrame, tables: Broadcast) -> DataFrame:
    def solve(symbols: pa.Array, *boundary_states: pa.Array) -> Columns:
        data, offsets = flatten_to_bytes(symbols)
        script = tables.value.solve(
            data, np.diff(offsets), *map(np.asarray, boundary_states)
        )
        edit_codes = binary_array(script.letters, np.arange(len(script.letters) + 1))
        roles = pa.array(map(ROLE_NAMES.get, STATES), pa.string()).take(script.states)
        edits = pa.StructArray.from_arrays(
            [edit_codes, script.rows, roles], ["letter", "row", "role"]
        )
        return script.costs, list_array(edits, script.segments, len(symbols))

    boundary_cols = ("entering", "following", "closing")
    solved = with_computed_columns(
        segments,
        "symbols",
        solve,
        EDIT_SCRIPT_SCHEMA,
        SYMBOLS_PER_SLICE,
        also=boundary_cols,
    )
    return solved.drop("symbols", *boundary_cols)


def _summarize_segments(segments: DataFrame) -> DataFrame:
    with_initials = segments.selectExpr(
        "*", "transform(rows, row -> left(row.role, 1)) AS initials"
    )
    return with_initials.selectExpr(
        "* EXCEPT (rows, edits, initials)",
        "array_min(rows.turn) AS low",
        "array_max(rows.turn) AS high",
        "size(array_compact(array_distinct(rows.turn))) AS turns",
        *(
            f"bigint(size(filter(rows.fault, fault -> fault = '{fault}'))) AS {fault}"
            for fault in FAULTS
        ),
        f"bigint(size(filter(initials, (own, no) -> get(initials, no - 1) || own NOT IN {VALID_ROLE_PAIRS}))) AS illegal",
        "initials[0] AS first_initial",
        "element_at(initials, -1) AS last_initial",
        "array_join(edits.letter, '') AS audit",
        f"array_join(transform({REPAIRED_TURNS_SQL}, row -> row.role || ':' || row.text), '\\n') AS transcript",
    )


def _merge_segment_summaries(summaries: DataFrame) -> DataFrame:
    """Sum counts across segment boundaries. SHA-256 digests cannot be merged, so transcripts are hashed as a stream."""
    adjusted = summaries.selectExpr(
        "* EXCEPT (turns, illegal, audit, transcript)",
        f"turns - if(lag(high) {SEGMENT_WINDOW_SQL} = low, 1, 0) AS turns",
        f"illegal + if(lag(last_initial) {SEGMENT_WINDOW_SQL} || first_initial NOT IN {VALID_ROLE_PAIRS}, 1, 0) AS illegal",
    )
    sums = (F.sum(name).alias(name) for name in ("turns", *FAULTS, "illegal", "cost"))
    totals = adjusted.groupBy("conv_id", "chain").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), *sums
    )
    transcripts = summaries.select("chain", "segment", "audit", "transcript")
    schema = "chain BIGINT, audit STRING, repaired_sha256 STRING"
    return totals.join(
        map_groups(transcripts, "chain", _hash_transcript, schema, order=["segment"]),
        "chain",
    )


def _hash_transcript(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    digest = hashlib.sha256()
    separator = b""
    audits = []
    for batch in batches:
        audits += batch["audit"].to_pylist()
        for transcript in filter(
            None, batch["transcript"].cast(pa.large_binary()).to_pylist()
        ):
            digest.update(separator + transcript)
            separator = b"\n"
    yield batch["chain"][:1], ["".join(audits)], [digest.hexdigest()]
