"""SentencePiece encoding and decoding with a suffix array over each batch.

Instead of looking up every substring of a text, each piece of the vocabulary is
looked up in the text: the distinct words of a batch are written one after the
other, their suffixes sorted, and a binary search for each piece gives the range
of suffixes that begin with it. These occurrences are the edges of a lattice over
the text; laid out by position, they are relaxed to the encoding. As the models are
of the BPE kind, edges are taken in order of their score, the leftmost first,
which gives the same ids as the sentencepiece library.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift.llm.words import gather_runs, run_hashes, utf8
from storelift.session import ship_package
from storelift.tables import read_table

SPAN_BYTES = 4 << 20
INDEXED_CHARS = 300_000
# Longer words are encoded one by one, as relaxing them in step would need as many steps as they have characters.
LONG_WORD = 64
NO_PIECE = np.int32(2**31 - 1)
SPACE = 0x20
DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass
class Vocabulary:
    """Pieces as UTF-8 with a plain space for the word mark, in order of their score.

    ``joined`` and ``offsets`` hold the bytes of every id, for decoding; ``bytes_at``
    is the id of byte 0; ``breaks`` marks bytes that stand in no piece with others.
    """

    ids: np.ndarray
    pieces: list[bytes]
    joined: np.ndarray
    offsets: np.ndarray
    bytes_at: int
    breaks: np.ndarray
    space_begins: bool


def load_vocabulary(path: str) -> Vocabulary:
    """Read a sentencepiece BPE model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    text = [b"" if model.is_control(i) or model.is_unknown(i) else bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(size)]
    normal = [i for i in range(size) if text[i] and not model.is_byte(i)]
    normal.sort(key=lambda i: (-model.get_score(i), i))
    several = [text[i] for i in normal if len(text[i].decode()) > 1]
    breaks = np.ones(256, dtype=bool)
    breaks[128:] = False
    breaks[list({byte for piece in several for byte in piece})] = False
    lengths = np.array([len(x) for x in text])
    return Vocabulary(
        ids=np.array(normal, dtype=np.int32), pieces=[text[i] for i in normal], joined=np.frombuffer(b"".join(text), np.uint8),
        offsets=np.concatenate([[0], np.cumsum(lengths)]), bytes_at=next(i for i in range(size) if model.is_byte(i)),
        breaks=breaks, space_begins=all(b" " not in piece.lstrip(b" ") for piece in several))


class Encoder:
    """Encodes batches of texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        lengths = np.array([len(x) for x in vocabulary.pieces])
        self.chars = np.array([len(x.decode()) for x in vocabulary.pieces])
        padded = np.zeros((len(lengths), 8 * -(-int(lengths.max()) // 8)), dtype=np.uint8)
        for i, piece in enumerate(vocabulary.pieces):
            padded[i, :len(piece)] = np.frombuffer(piece, np.uint8)
        self.blocks = padded.view(">u8").astype(np.uint64)
        # Bits of each 8-byte block that belong to the piece.
        kept = np.clip(lengths[:, None] - 8 * np.arange(self.blocks.shape[1]), 0, 8).astype(np.uint64)
        self.masks = np.where(kept == 0, np.uint64(0), ~np.uint64(0) << (np.uint64(8) * (np.uint64(8) - np.maximum(kept, 1))))

    def match(self, data: np.ndarray, char_start: np.ndarray) -> np.ndarray:
        """Where pieces occur: the rank of the piece that begins at each character with each length, or NO_PIECE."""
        width = self.blocks.shape[1] * 8
        long = np.concatenate([data, np.zeros(width + 8, dtype=np.uint8)])
        windows = np.zeros(len(data) + width, dtype=np.uint64)
        for i in range(8):
            windows = (windows << np.uint64(8)) | long[i:len(windows) + i]
        key = windows[char_start]
        suffixes = np.argsort(key)
        key = key[suffixes]
        low = np.searchsorted(key, self.blocks[:, 0])
        high = np.searchsorted(key, self.blocks[:, 0] | ~self.masks[:, 0], side="right")
        found = high - low
        piece = np.repeat(np.arange(len(found)), found)
        char = suffixes[np.arange(len(piece)) + np.repeat(low - np.cumsum(found) + found, found)]
        for block in range(1, self.blocks.shape[1]):
            more = np.flatnonzero(self.masks[piece, block])
            if not len(more):
                break
            wrong = windows[char_start[char[more]] + 8 * block] & self.masks[piece[more], block] != self.blocks[piece[more], block]
            keep = np.ones(len(piece), dtype=bool)
            keep[more[wrong]] = False
            piece, char = piece[keep], char[keep]
        edges = np.full((len(char_start), self.chars.max() + 1), NO_PIECE)
        edges[char, self.chars[piece]] = piece
        return edges

    def relax(self, edges: np.ndarray, first: np.ndarray) -> np.ndarray:
        """First characters of the pieces that encode the words beginning at ``first``.

        Every word joins its best pair of neighbouring pieces, again and again.
        """
        n, most = len(edges), edges.shape[1] - 1
        sizes = np.diff(first, append=n)
        begins = np.zeros(n + 1, dtype=bool)
        begins[n] = True
        for word in np.flatnonzero(sizes > LONG_WORD):
            begins[relax_long_word(edges, first[word], first[word] + sizes[word])] = True
        short = sizes <= LONG_WORD
        word = np.repeat(np.arange(len(first)), np.where(short, sizes, 0))
        start = np.flatnonzero(np.repeat(short, sizes))
        word_end = first + sizes
        while len(start):
            following = np.append(start[1:], n)
            last = np.append(word[1:] != word[:-1], True)
            after = np.where(last, 0, np.append(following[1:], n))
            after[:-1][last[1:]] = word_end[word[:-1][last[1:]]]
            after[last] = start[last]
            length = after - start
            rank = np.where((length > 0) & (length <= most), edges[start, np.clip(length, 0, most)], NO_PIECE)
            heads = np.flatnonzero(np.append(True, last[:-1]))
            best = np.minimum.reduceat(rank, heads)
            counts = np.diff(heads, append=len(start))
            over = np.repeat(best == NO_PIECE, counts)
            begins[start[over]] = True
            pair = np.flatnonzero((rank == np.repeat(best, counts)) & ~over)
            pair = pair[np.diff(word[pair], prepend=-1) != 0]
            keep = ~over
            keep[pair + 1] = False
            start, word = start[keep], word[keep]
        return np.flatnonzero(begins[:n])

    def encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words ``data[offsets[i]:offsets[i + 1]]``, and where each word's ids begin."""
        ids, counts, lo = [], [], 0
        while lo < len(offsets) - 1:
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + INDEXED_CHARS, side="right")) - 1)
            text, first = data[offsets[lo]:offsets[hi]], offsets[lo:hi] - offsets[lo]
            char_start = np.flatnonzero((text & 0xC0) != 0x80)
            edges = self.match(text, char_start)
            # A piece may not reach into the next word.
            word_first = np.searchsorted(char_start, first)
            room = np.repeat(np.append(word_first[1:], len(char_start)), np.diff(word_first, append=len(char_start))) - np.arange(len(char_start))
            edges[np.arange(edges.shape[1]) > room[:, None]] = NO_PIECE
            begin = self.relax(edges, word_first)
            rank = edges[begin, np.diff(begin, append=len(char_start))]
            known = rank != NO_PIECE
            at, end = char_start[begin], np.append(char_start[begin[1:]], len(text))
            width = np.where(known, 1, end - at)
            position = np.cumsum(width) - width
            out = np.empty(width.sum(), dtype=np.int32)
            out[position[known]] = self.vocabulary.ids[rank[known]]
            # Characters without a piece are written as their bytes.
            for i in np.flatnonzero(~known):
                out[position[i]:position[i] + width[i]] = text[at[i]:end[i]].astype(np.int32) + self.vocabulary.bytes_at
            ids.append(out)
            counts.append(np.add.reduceat(width, np.searchsorted(begin, word_first)))
            lo = hi
        return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(counts))])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of every text; null and empty texts have none."""
        texts = pc.replace_substring(texts.fill_null(""), "▁", " ")
        filled = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        data, bounds = utf8(filled)
        ids, ends, total, lo = [], np.zeros(len(bounds), dtype=np.int64), 0, 0
        size = SPAN_BYTES
        while lo < len(data):
            part = data[lo:lo + size]
            begins = self.vocabulary.breaks[part]
            begins[1:] |= begins[:-1]
            if self.vocabulary.space_begins:
                begins[1:] |= (part[1:] == SPACE) & (part[:-1] != SPACE)
            rows = slice(np.searchsorted(bounds, lo), np.searchsorted(bounds, lo + len(part)))
            begins[bounds[rows] - lo] = True
            begins[0] = True
            start = np.flatnonzero(begins)
            if lo + len(part) < len(data):
                # The last word may go on, and is left to the next span.
                if len(start) == 1:
                    size *= 2
                    continue
                part, start = part[:start[-1]], start[:-1]
                rows = slice(rows.start, np.searchsorted(bounds, lo + len(part)))
            offsets = np.append(start, len(part))
            _, picked, word = np.unique(run_hashes(part, start, offsets[1:]), return_index=True, return_inverse=True)
            found, found_at = self.encode_words(*gather_runs(part, offsets, picked))
            out, at = gather_runs(found, found_at, word)
            ends[rows] = total + at[np.searchsorted(start, bounds[rows] - lo)]
            ids.append(out)
            total += len(out)
            lo, size = lo + len(part), SPAN_BYTES
        ends[bounds == len(data)] = total
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids) if ids else [], pa.int32()))


def relax_long_word(edges: np.ndarray, first: int, end: int) -> list[int]:
    """The same relaxation for one long word, with a queue of the pairs in order of their rank and place."""
    most = edges.shape[1] - 1
    after = {i: i + 1 for i in range(first, end)}
    before = {i + 1: i for i in range(first, end)}
    queue: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        stop = after.get(after.get(start, end), 0)
        if 0 < stop - start <= most and edges[start, stop - start] != NO_PIECE:
            heapq.heappush(queue, (int(edges[start, stop - start]), start, stop))

    for i in range(first, end):
        offer(i)
    while queue:
        _, start, stop = heapq.heappop(queue)
        middle = after.get(start)
        if middle is None or after.get(middle) != stop:
            continue
        del after[middle]
        after[start], before[stop] = stop, start
        offer(start)
        if start > first:
            offer(before[start])
    return list(after)


def decode(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Texts of lists of ids. Control ids stand for nothing, and bytes that are no UTF-8 for U+FFFD."""
    flat, ends = ids.flatten().to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    data, at = gather_runs(vocabulary.joined, vocabulary.offsets, flat)
    bounds = at[ends - ends[0]]
    # The space that encoding put before the text goes.
    led = (np.diff(bounds) > 0) & (np.append(data, 0)[bounds[:-1]] == SPACE)
    data = np.delete(data, bounds[:-1][led])
    bounds = bounds - np.concatenate([[0], np.cumsum(led)])
    texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
    try:
        return texts.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([x.decode(errors="replace") for x in texts.to_pylist()], pa.string())


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add token_ids, n_tokens and lossless to the documents.

    ``lossless`` says that decoding the ids gives the text again; this fails only for
    texts that hold the word mark itself, which becomes a space. Null and empty
    texts have no tokens. Earlier columns of these names are replaced; all other
    columns and all rows stay.
    """
    ship_package(documents.sparkSession)
    documents = documents.drop("token_ids", "n_tokens", "lossless")
    schema = documents.select("*", F.lit(None).cast("array<int>").alias("token_ids"), F.lit(0).alias("n_tokens"), F.lit(True).alias("lossless")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for lo in range(0, batch.num_rows, 2000):
                part = batch.slice(lo, 2000)
                texts = part.column("text")
                ids = encoder.encode(texts)
                same = pc.equal(decode(ids, vocabulary), texts.fill_null("").cast(pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, ids, ids.value_lengths(), same],
                                                 names=[*part.schema.names, "token_ids", "n_tokens", "lossless"])

    return documents.mapInArrow(encode, schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, decoded again as a check."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(documents, load_vocabulary(default_model())).drop("text")


def encode_corpus(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every document."""
    return encode_texts(documents, load_vocabulary(default_model()))
