"""Token counts by a vocabulary file, exact for texts of any length.

A huge text is encoded in overlapping chunks with character offsets.  Two
neighbouring chunks are spliced where both begin a token at the same place
after the same token and white space: no token of these vocabularies spans
white space, so nothing left of such a place can change what lies right of
it.  If the overlap holds no such place, it is widened until it does.

A shorter text is a single chunk.  White space is a proven boundary inside it
as well, so a task encodes each distinct word once and adds up the counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewatch.llm.batches import add_columns, read_rows, utf8

VOCABULARY = "word_bpe_49k.json"
#: Words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def load_tokenizer(path: str):
    """A tokenizer file without truncation or padding, running on one thread."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splice(left: list[tuple[int, int]], right: list[tuple[int, int]], text: str) -> tuple[int, int] | None:
    """How many tokens to keep of ``left`` and to skip of ``right``, or None.

    Both lists hold each token's (start, end) in ``text``; the last boundary
    that both share after white space is taken.
    """
    starts = {start: j for j, (start, _) in enumerate(right) if j}
    for i in range(len(left) - 1, 0, -1):
        j = starts.get(left[i][0])
        if j and left[i - 1] == right[j - 1] and text[left[i - 1][1]:left[i][0]].isspace():
            return i, j
        if left[i][0] < right[0][0]:
            break
    return None


def count_in_chunks(tokenizer, text: str, chunk: int, overlap: int) -> int:
    """Tokens of one text, encoded about ``chunk`` characters at a time."""

    def spans(start: int, stop: int) -> list[tuple[int, int]]:
        found = tokenizer.encode(text[start:stop], add_special_tokens=False).offsets
        return [(start + a, start + b) for a, b in found]

    total, begin, end = 0, 0, min(chunk, len(text))
    held = spans(begin, end)
    while end < len(text):
        width, stop = overlap, min(len(text), end + max(chunk, end - begin))
        while True:
            start = max(begin, end - width)
            following = spans(start, stop)
            if start == begin:  # the overlap reached the last splice: encode on from there
                held = following
                break
            if following and (cut := splice(held, following, text)):
                total += cut[0]
                held = following[cut[1]:]
                begin = held[0][0]
                break
            width *= 2
        end = stop
    return total + len(held)


def count_tokens(df: DataFrame, tokenizer_path: str, text: str = "text", huge: int = 50_000,
                 overlap: int = 256) -> DataFrame:
    """``df`` with ``n_bytes`` (of the UTF-8 text) and ``n_tokens``.

    Texts of more than ``huge`` characters are encoded in chunks of that size,
    ``overlap`` characters being shared at first.  No special tokens are
    added; their strings inside a text count as the library counts them by
    default.  A null or empty text has 0 bytes and 0 tokens.
    """
    at = df.columns.index(text)

    def start():
        tokenizer, counts = load_tokenizer(tokenizer_path), {}

        def compute(batch):
            texts = utf8(batch.column(at))
            parts = [x.split() if len(x) <= huge else None for x in texts]
            if len(counts) > REMEMBERED_WORDS:
                counts.clear()
            new = list({w for p in parts if p for w in p if w not in counts})
            for k in range(0, len(new), 20_000):
                some = new[k:k + 20_000]
                encoded = tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
                counts.update(zip(some, map(len, encoded)))
            tokens = [count_in_chunks(tokenizer, x.decode(), huge, overlap) if p is None
                      else sum(map(counts.__getitem__, p)) for x, p in zip(texts, parts)]
            return [list(map(len, texts)), tokens]

        return compute

    return add_columns(df, "n_bytes long, n_tokens long", start)


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    counted = count_tokens(read_rows(spark, data_dir, "documents", "doc_id", "text"), path)
    return counted.selectExpr("doc_id", "n_bytes", "n_tokens", f"n_tokens > {int(limit)} AS over_limit")
