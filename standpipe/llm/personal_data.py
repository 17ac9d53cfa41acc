"""Detection and redaction of personally identifiable information (PII).

Regular expressions detect email addresses, IP addresses, card numbers and international phone
numbers. A skip-chain conditional random field (CRF, see `skip_chains`) tags every token, using
those matches as features, and adds PII that depends on context: names, street addresses,
identifiers, local phone numbers and obfuscated email addresses, along with their other mentions in
the text. The CRF is trained on a bounded sample and broadcast, so detection needs no shuffle.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from standpipe.llm.arrays import changes
from standpipe.llm.personal_examples import planted
from standpipe.llm.personal_patterns import PATTERN_KINDS, Span, find_pattern_spans
from standpipe.llm.rows import named, pack_rows, unpack_rows
from standpipe.llm.skip_chains import Batch, Tagger, train_crf
from standpipe.llm.tokens import Tokens, tokenize
from standpipe.llm.words import null_to_empty

PII_KINDS = (*PATTERN_KINDS, "name", "address", "identifier")
MAX_EXAMPLES = 4000
MIN_PROBABILITY = 0.8

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_EXAMPLE_TYPE = pa.struct(
    {"text": pa.string(), "spans": pa.list_(pa.struct(_SPAN_FIELDS))}
)
_FINDINGS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS | {"by_pattern": pa.bool_()}))
_PASSAGE_CHARS = 250
_EXAMPLES_PER_STEP = 25
# Whole texts are tagged in batches of about this size so that their arrays fit in the CPU cache.
_TEXT_BATCH_BYTES = 2**18


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Generate training examples (`text`, `spans`) for an unlabeled corpus; see `personal_examples`.

    Each example uses a 250-character passage from a random offset in a random document. Passages
    are reused if the corpus is small. If it has no text, the examples are entirely synthetic.
    """
    text = null_to_empty("text")
    start = pmod(xxhash64("lot"), greatest(length(text) - _PASSAGE_CHARS + 1, lit(1)))
    passage = substring(text, start.cast("int") + 1, _PASSAGE_CHARS).cast("binary")
    sample = _sample_by_hash(docs.select("doc_id", "text"), n_examples, passage=passage)
    passages = _decode_texts(sample["passage"]) or [""]

    def generate_batch(seeds: pa.Array) -> pa.Array:
        examples = [
            planted(passages[seed % len(passages)], seed) for seed in seeds.to_pylist()
        ]
        return pa.array(examples, _EXAMPLE_TYPE)

    example = arrow_udf(generate_batch, from_arrow_type(_EXAMPLE_TYPE))("id").alias(
        "example"
    )
    return (
        docs.sparkSession.range(0, n_examples, 1, 4).select(example).select("example.*")
    )


def train_tagger(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train the CRF on up to `max_examples` rows of `text` and `spans`, sampled by content hash.

    Each span has a `kind` from `PII_KINDS`, a `start` and an `end`. Where spans overlap, the later
    one takes precedence. Rows are deduplicated and nulls are treated as empty. A CRF trained on no
    examples detects nothing.
    """
    rows = examples.select("text", "spans")
    sample = _sample_by_hash(
        rows, max_examples, text=col("text").cast("binary"), spans=col("spans")
    )
    batches = []
    for offset in range(0, len(sample), _EXAMPLES_PER_STEP):
        batch_rows = sample.slice(offset, _EXAMPLES_PER_STEP)
        texts = _decode_texts(batch_rows["text"])
        tokens = tokenize(texts)
        gold_spans = [
            [(span["kind"], span["start"], span["end"]) for span in spans or () if span]
            for spans in batch_rows["spans"].to_pylist()
        ]
        batches.append(
            Batch(
                tokens,
                _spans_to_labels(tokens, find_pattern_spans(texts)),
                _spans_to_labels(tokens, gold_spans),
            )
        )
    return train_crf(batches, len(PII_KINDS) + 1)


def find_personal_data(
    docs: DataFrame, tagger: Tagger, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add `personal_data`, an array of PII spans with `kind`, `start`, `end` and `by_pattern`.

    Offsets are 0-based code points, and the end is exclusive. All pattern matches are included. The
    CRF adds spans with at least `min_probability`, unless they lie within pattern matches. Spans
    are sorted by kind in `PII_KINDS` order, then by start and end, and may overlap.

    Each row is scanned independently and in full, in time and memory linear in its length. IDs and
    duplicate rows have no effect, and empty input gives empty output. Null or empty texts have no
    spans. Other columns pass through, but an existing `personal_data` column is overwritten.
    """
    detections = _build_detection_column(
        docs, tagger, min_probability, _FINDINGS_TYPE, lambda text, spans: spans
    )
    return unpack_rows(pack_rows(docs, found=detections), personal_data=col("found"))


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder such as [NAME].

    Overlapping spans are merged and masked with the kind of the first. Null texts stay null.
    """
    masked = _build_detection_column(
        docs, tagger, min_probability, pa.string(), _mask_spans
    )
    return unpack_rows(
        pack_rows(docs, text=when(isnotnull("text"), masked)), text=col("text")
    )


def _sample_by_hash(rows: DataFrame, n: int, /, **columns: Column) -> pa.Table:
    """Collect `columns` for up to `n` distinct rows with the lowest hash, which is stored in `lot`.

    Only about 2n rows pass the scan filter, regardless of input size.
    """
    hashed = rows.withColumn("lot", shiftrightunsigned(xxhash64(*rows.columns), 2))
    candidates = hashed.where(col("lot") <= 2.0**62 * 2 * n / max(rows.count(), 1))
    return (
        candidates.select("lot", *named(**columns))
        .distinct()
        .toArrow()
        .sort_by("lot")[:n]
    )


def _build_detection_column(
    docs: DataFrame,
    tagger: Tagger,
    min_probability: float,
    result_type: pa.DataType,
    result_fn: Callable[[str, list[tuple]], object],
) -> Column:
    """Build a column that applies `result_fn` to each text and its detected spans."""
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tuple(tagger))

    def detect_pii(column: pa.Array) -> pa.Array:
        results = []
        for texts in _iter_text_batches(column):
            results += map(
                result_fn,
                texts,
                _detect_spans(texts, Tagger(*broadcast_tagger.value), min_probability),
            )
        return pa.array(results, result_type)

    return arrow_udf(detect_pii, from_arrow_type(result_type))(
        null_to_empty("text").cast("binary")
    )


def _iter_text_batches(column: pa.Array) -> Iterator[list[str]]:
    batch_ids = (
        np.cumsum(pc.binary_length(column).to_numpy(), dtype=np.int64)
        // _TEXT_BATCH_BYTES
    )
    starts = np.flatnonzero(changes(batch_ids)).tolist()
    for start, end in zip(starts, [*starts[1:], len(column)]):
        yield _decode_texts(column[start:end])


def _decode_texts(column: pa.Array | pa.ChunkedArray) -> list[str]:
    return [(text or b"").decode(errors="replace") for text in column.to_pylist()]


def _detect_spans(
    texts: list[str], tagger: Tagger, min_probability: float
) -> list[list[tuple]]:
    tokens = tokenize(texts)
    matches = find_pattern_spans(texts)
    detections = [[(*span, True) for span in spans] for spans in matches]
    batch = Batch(tokens, _spans_to_labels(tokens, matches))
    for row, label, start, end in tagger.entities(batch, min_probability):
        detections[row].append((PII_KINDS[label - 1], start, end, False))
    return [
        sorted(row_spans, key=lambda span: (PII_KINDS.index(span[0]), *span[1:]))
        for row_spans in detections
    ]


def _spans_to_labels(tokens: Tokens, spans: list[list[Span]]) -> np.ndarray:
    if unknown_kinds := {span[0] for row_spans in spans for span in row_spans} - set(
        PII_KINDS
    ):
        raise ValueError(
            f"{unknown_kinds} aren't among the kinds of personal data: {PII_KINDS}"
        )
    return tokens.marked(
        [
            [(PII_KINDS.index(kind) + 1, *offsets) for kind, *offsets in row_spans]
            for row_spans in spans
        ]
    )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
