"""Main text of web pages by a linear-chain conditional random field.

A page is cut into leaf blocks: runs of text with the same block-level
ancestors.  Each block is scored by the tags and class names of its ancestors
and by its text, neighbouring blocks by whether the label changes, and the
best labelling of the whole page is found by the Viterbi algorithm.  The
weights are trained on the labelled pages of :mod:`tidewatch.llm.labelled_pages`.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.batches import add_columns, read_rows, utf8
from tidewatch.llm.labelled_pages import labelled_pages

#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|title|svg|iframe|object|select|textarea|button"
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-z][a-z0-9-]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul caption""".split())
#: An element of the first kind ends an open one of the second, unless the third lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
        "tr": ({"tr"}, {"table"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}


@dataclass
class Model:
    """Weights in favour of article text, by feature, and for a change of label."""

    weights: dict[str, float] = field(default_factory=dict)
    change: tuple[float, float] = (0.0, 0.0)


def ancestor_features(tag: str, attributes: str) -> list[str]:
    names = " ".join("".join(x) for x in NAMES.findall(attributes)).lower()
    return [f"<{tag}>", *{f".{x}" for x in re.split(r"[^a-z]+", names) if x}]


def text_features(text: str, linked: bool) -> list[str]:
    size = text.count(" ") + 1
    found = [f"words>{n}" for n in (1, 4, 10, 25) if size > n]
    if text[-1] in ".!?:":
        found.append("sentence")
    if linked:
        found.append("linked")
    if "©" in text:
        found.append("copyright")
    return found


def leaf_blocks(page: str) -> list[tuple[str, tuple[tuple[str, str], ...], bool]]:
    """(text, ancestors as (tag, attributes), whether all of it is a link) of each leaf block."""
    found, parts, at, plain, link = [], [], 0, False, 0
    open_: list[tuple[str, str]] = []

    def flush() -> None:
        nonlocal parts, plain
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            found.append((text, tuple(open_), not plain))
        parts, plain = [], False

    def text(piece: str) -> None:
        nonlocal plain
        if piece:
            parts.append(piece)
            plain = plain or not link and not piece.isspace()

    for m in MARKUP.finditer(page):
        text(page[at:m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if tag == "a":
            link = 0 if m[2] else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            flush()
            if m[2]:
                for k in range(len(open_) - 1, -1, -1):
                    if open_[k][0] == tag:
                        del open_[k:]
                        break
                continue
            if open_ and open_[-1][0] == "p":
                open_.pop()
            ended, within = ENDS.get(tag, ((), ()))
            for k in range(len(open_) - 1, -1, -1) if ended else ():
                if open_[k][0] in within:
                    break
                if open_[k][0] in ended:
                    del open_[k:]
                    break
            if tag != "hr":
                open_.append((tag, m[4]))
    text(page[at:])
    flush()
    return found


def block_scores(blocks, weights: dict[str, float], known: dict) -> list[float]:
    """Score of each block in favour of article text; ``known`` keeps those of ancestors."""
    scores = []
    for text, ancestors, linked in blocks:
        score = weights.get("", 0.0) + sum(weights.get(f, 0.0) for f in text_features(text, linked))
        for a in ancestors:
            if (s := known.get(a)) is None:
                s = known[a] = sum(weights.get(f, 0.0) for f in ancestor_features(*a))
            score += s
        scores.append(score)
    return scores


def viterbi(scores: list[float], change: tuple[float, float]) -> list[bool]:
    """The labelling with the best sum of scores and changes (into and out of the article)."""
    enter, leave = change
    no, yes, came = 0.0, 0.0, []
    for k, score in enumerate(scores):
        from_yes, from_no = (yes + leave > no, no + enter > yes) if k else (False, False)
        no, yes = max(no, yes + leave) if k else 0.0, (max(yes, no + enter) if k else 0.0) + score
        came.append((from_yes, from_no))
    labels, label = [], yes > no
    for from_yes, from_no in reversed(came):
        labels.append(label)
        label = not from_no if label else from_yes
    return labels[::-1]


def train(pages: list[tuple[str, list[str]]], steps: int = 150, rate: float = 0.3, penalty: float = 1e-4) -> Model:
    """Fit the field to labelled pages by gradient ascent on the likelihood of their labels.

    Pages are padded to one length, so that the forward and backward sums run
    over all of them at once.
    """
    rows = []
    for page, article in pages:
        wanted, labelled = iter([*article, None]), []
        expected = next(wanted)
        for text, ancestors, linked in leaf_blocks(page):
            features = ["", *text_features(text, linked), *(f for a in ancestors for f in ancestor_features(*a))]
            labelled.append((features, text == expected))
            if text == expected:
                expected = next(wanted)
        rows.append(labelled)
    names = {f: i for i, f in enumerate(sorted({f for row in rows for features, _ in row for f in features}))}
    longest = max(map(len, rows))
    x = np.zeros((len(rows), longest, len(names)), np.float32)
    y, real = np.zeros((len(rows), longest), int), np.zeros((len(rows), longest), bool)
    for i, row in enumerate(rows):
        for k, (features, label) in enumerate(row):
            np.add.at(x[i, k], [names[f] for f in features], 1)
            y[i, k], real[i, k] = label, True
    pairs = real[:, 1:]
    w, change = np.zeros(len(names), np.float32), np.zeros(2)
    moment, spread = np.zeros(len(names) + 2), np.zeros(len(names) + 2)
    for step in range(1, steps + 1):
        unary = np.zeros((len(rows), longest, 2))
        unary[..., 1] = np.where(real, x @ w, 0)
        turn = np.array([[0, change[0]], [change[1], 0]])
        ahead, behind = unary.copy(), np.zeros_like(unary)
        for k in range(1, longest):
            ahead[:, k] += np.logaddexp.reduce(ahead[:, k - 1, :, None] + turn * pairs[:, k - 1, None, None], axis=1)
        for k in range(longest - 2, -1, -1):
            behind[:, k] = np.logaddexp.reduce((unary[:, k + 1] + behind[:, k + 1])[:, None] + turn * pairs[:, k, None, None], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        p = np.exp(ahead + behind - total)[..., 1]
        both = np.exp(ahead[:, :-1, :, None] + turn + (unary + behind)[:, 1:, None] - total[..., None]) * pairs[..., None, None]
        slope = np.append(np.einsum("ik,ikf->f", (y - p) * real, x) / len(rows) - penalty * w,
                          [((1 - y[:, :-1]) * y[:, 1:] * pairs - both[..., 0, 1]).sum() / len(rows),
                           (y[:, :-1] * (1 - y[:, 1:]) * pairs - both[..., 1, 0]).sum() / len(rows)])
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        move = rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
        w, change = w + move[:-2].astype(np.float32), change + move[-2:]
    return Model({f: float(w[i]) for f, i in names.items()}, (float(change[0]), float(change[1])))


def main_text(page: str, model: Model, known: dict) -> str:
    blocks = leaf_blocks(page)
    keep = viterbi(block_scores(blocks, model.weights, known), model.change)
    return " ".join(text for (text, _, _), kept in zip(blocks, keep) if kept)


def extract_text(df: DataFrame, page: str = "html", model: Model | None = None, examples: int = 400) -> DataFrame:
    """``df`` with ``text``, the main text of its pages; null and empty pages have none ('').

    Without a ``model``, one is trained on ``examples`` labelled pages.
    """
    at, model = df.columns.index(page), model or train(labelled_pages(examples))

    def start():
        known: dict = {}

        def compute(batch):
            if len(known) > 100_000:
                known.clear()
            return [[main_text(x.decode(), model, known) for x in utf8(batch.column(at))]]

        return compute

    return add_columns(df, "text string", start)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_text(read_rows(spark, data_dir, "pages", "page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
