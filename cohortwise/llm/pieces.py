"""SentencePiece encoding with reproducible sampled segmentations, and lossless decoding."""

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrays import slice_by_size
from cohortwise.llm.frames import column
from cohortwise.llm.piece_lattice import (
    Vocabulary,
    from_byte_buffer,
    to_byte_buffer,
    sample_segmentations,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "▁"
MAX_PIECES = 1 << 20
ENCODE_BATCH_BYTES = 3 << 20
DECODE_BATCH_IDS = 1 << 20


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert BPE merge ranks to Zipfian log probabilities. Return unigram scores unchanged."""
    if not np.array_equal(scores, np.round(scores)):
        return scores
    ranks = np.argsort(np.argsort(-scores, kind="stable"))
    # The offset keeps the earliest merges from outweighing the whole words that contain them.
    weights = 1 / (ranks + 256)
    return np.log(weights / weights.sum())


def _build_trie(piece_bytes: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    transitions: dict[int, int] = {}
    piece_at_node = {}
    for piece, data in piece_bytes.items():
        node = 0
        for byte in data:
            node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
        piece_at_node[node] = piece
    pieces = [piece_at_node.get(node, -1) for node in range(len(transitions) + 1)]
    return np.array(list(transitions), np.int64), np.array(pieces, np.int32)


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback, by default from ``$TOKENIZER_DIR``.

    The file is only needed on the driver. The model's normalisation rules are not applied, because
    they are lossy.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    tokens = model.id_to_piece(list(range(len(model))))
    byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if len(tokens) > MAX_PIECES or not all(map(model.is_byte, byte_pieces)):
        raise ValueError(
            f"the model needs byte fallback and at most {MAX_PIECES} pieces"
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_pieces = {
        piece: token.replace(WORD_BOUNDARY_MARKER, " ").encode()
        for piece, token in enumerate(tokens)
        if not any(check(piece) for check in special_checks)
    }
    bytes_by_id = normal_pieces | {
        piece: bytes([byte]) for byte, piece in enumerate(byte_pieces)
    }
    log_probabilities = np.zeros(len(tokens))
    scores = _log_probabilities(
        np.array([model.get_score(piece) for piece in normal_pieces])
    )
    log_probabilities[list(normal_pieces)], log_probabilities[byte_pieces] = (
        scores,
        scores.min(),
    )
    has_byte_pair = np.zeros(1 << 16, bool)
    has_byte_pair[
        [a * 256 + b for data in normal_pieces.values() for a, b in pairwise(data)]
    ] = True
    return Vocabulary(
        *to_byte_buffer(
            pa.array([bytes_by_id.get(piece, b"") for piece in range(len(tokens))])
        ),
        log_probabilities,
        np.array([len(token) == 1 for token in tokens]),
        np.array(byte_pieces, np.int32),
        has_byte_pair,
        *_build_trie(normal_pieces),
        leading_space=model.encode("a", out_type=str)[0].startswith(
            WORD_BOUNDARY_MARKER
        ),
    )


def _encode(
    vocabulary: Vocabulary, texts: pa.Array, seeds: pa.Array, alpha: float
) -> pa.Array:
    inputs = texts.fill_null(b"")
    if vocabulary.leading_space:
        prefixed = pc.binary_replace_slice(inputs, 0, 0, b" ")
        inputs = pc.if_else(pc.equal(pc.binary_length(inputs), 0), inputs, prefixed)
    ids, offsets = sample_segmentations(
        vocabulary, inputs, seeds.to_numpy().view(np.uint64), alpha
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids, mask=texts.is_null())


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    piece_bytes = from_byte_buffer(vocabulary.spellings, vocabulary.spelling_offsets)
    ids = id_lists.flatten()
    is_valid = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(piece_bytes)))
    data, ends = to_byte_buffer(
        piece_bytes.take(pc.if_else(is_valid, ids, None)).fill_null("�".encode())
    )
    offsets = id_lists.offsets.to_numpy()
    texts = from_byte_buffer(data, ends[offsets - offsets[0]]).cast(pa.binary())
    if vocabulary.leading_space:
        stripped = pc.binary_replace_slice(texts, 0, 1, b"")
        texts = pc.if_else(pc.starts_with(texts, " "), stripped, texts)
    return pc.if_else(id_lists.is_null(), None, texts)


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    key_column: str = "doc_id",
    text_column: str = "text",
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation, and ``lossless``, whether the text round-trips.

    Each possible segmentation is sampled in proportion to the product of its piece probabilities
    raised to ``alpha`` (Kudo, 2018): 0 is uniform, and a large value selects the most likely one.
    Sampling depends only on ``seed`` and the row's key and text, so it is deterministic across
    reruns, retries and duplicate rows. Change ``seed`` for each epoch. No shuffle is required.

    Null text produces null ids and empty text an empty list. Null keys are handled like any other
    key. Texts are not truncated, and out-of-vocabulary characters use byte fallback. Existing
    ``piece_ids`` and ``lossless`` columns are replaced.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @F.arrow_udf("ids array<int>, lossless boolean")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        local_vocab = Vocabulary(**broadcast_vocab.value)
        for texts, seeds in batches:
            sizes = pc.binary_length(texts).fill_null(0).to_numpy()
            for chunk in slice_by_size(sizes, ENCODE_BATCH_BYTES):
                ids = _encode(local_vocab, texts[chunk], seeds[chunk], alpha)
                lossless = pc.equal(_decode(local_vocab, ids), texts[chunk]).fill_null(
                    True
                )
                yield pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    encoded = encode(
        column(text_column).cast("binary"), F.xxhash64(F.lit(seed), column(key_column))
    )
    return docs.withColumns(
        {"piece_ids": encoded["ids"], "lossless": encoded["lossless"]}
    )


def decode_pieces(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "piece_ids",
    output: str = "text",
) -> DataFrame:
    """Decode any segmentation in ``ids_column`` to text, adding or replacing column ``output``.

    A null list decodes to null and an empty list to an empty string. Control pieces are skipped.
    Null ids, out-of-vocabulary ids and invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_vocab = Vocabulary(**broadcast_vocab.value)
        for id_lists in batches:
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            for chunk in slice_by_size(sizes, DECODE_BATCH_IDS):
                yield _decode(local_vocab, id_lists[chunk])

    return encoded.withColumn(
        output, F.make_valid_utf8(decode(column(ids_column)).cast("string"))
    )
