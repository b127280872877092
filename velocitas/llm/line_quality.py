"""Quality rules for documents, judged line by line.

Every line is first tested on its own: does it end like a sentence, is it a
menu, is it page furniture?  Lines that fail are cut.  A document that loses
too large a share of its text this way is rejected, as is one that is too short
or repeats long passages; the others keep their good lines.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocitas.llm.common import text_or_empty

WORD = re.compile(r"[^ \t-\r]+")
SYMBOL = re.compile(r"[#*$%&|<>]")

# Marks that end a sentence, and what may follow them on the line.
SENTENCE_END = re.compile(r"""[.!?…:;。！？؟।]["'”’»›)\]]*\s*$""")
SHOUTED = re.compile(r"[!?]{2,}")
# Marks between the entries of a menu, a breadcrumb trail or a tag list.
MENU_MARK = re.compile(r"\s[|»›•·>/]\s|\t")
# Phrases of page furniture: notices, prompts and links around an article.
FURNITURE = re.compile(
    r"\b(all rights reserved|cookies? (policy|settings)|use(s)? cookies|privacy policy|terms (of (use|service)|and conditions)"
    r"|enable javascript|sign (in|up)|log ?in|subscribe (now|to)|newsletter|click here|read more|share (this|on)"
    r"|follow us|skip to (main )?content|back to top|lorem ipsum)\b|©",
    re.IGNORECASE,
)

REPORT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, lost_share double, kept boolean, cut_lines array<string>, text string"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    ``min_words`` and ``max_repeated`` judge the whole document; a line fails
    if it has more than ``symbols_a_word`` symbols, ``shouts_a_word`` doubled
    exclamation or question marks, or ``menu_marks`` menu marks with no more
    than ``menu_words`` words between them; furniture phrases count on lines
    of up to ``furniture_words`` words; lines of up to ``heading_words`` words
    need no sentence end.  A document that loses more than ``max_lost`` of its
    characters is rejected.
    """

    min_words: int = 20
    max_repeated: float = 0.3
    symbols_a_word: float = 0.2
    shouts_a_word: float = 0.2
    menu_marks: int = 3
    menu_words: int = 4
    furniture_words: int = 25
    heading_words: int = 10
    max_lost: float = 0.3


def line_fault(line: str, n_words: int, rules: LineRules) -> str | None:
    """Why a line with ``n_words`` words fails (``menu, symbols, furniture, punctuation``), or None."""
    marks = len(MENU_MARK.findall(line))
    if marks >= rules.menu_marks and n_words - marks <= rules.menu_words * (marks + 1):
        return "menu"
    if len(SYMBOL.findall(line)) > rules.symbols_a_word * n_words:
        return "symbols"
    if n_words <= rules.furniture_words and FURNITURE.search(line):
        return "furniture"
    if len(SHOUTED.findall(line)) > rules.shouts_a_word * n_words:
        return "punctuation"
    if n_words > rules.heading_words and not SENTENCE_END.search(line):
        return "punctuation"
    return None


def repeated_words(words: list[str], window: int = 8) -> int:
    """Words that lie in runs of ``window`` words found twice or more.  ``window`` is a power of two.

    Words become numbers, then pairs of neighbours become numbers, pairs of
    pairs, and so on: after log2(window) steps equal numbers are equal runs.
    As soon as all are different, no longer run can repeat.
    """
    if len(words) <= window:
        return 0
    known: dict[str, int] = {}
    runs = np.fromiter((known.setdefault(word, len(known)) for word in words), "int64", len(words))
    different, width = len(known), 1
    while width < window:
        if different == len(runs):
            return 0
        values, runs = np.unique(runs[:-width] * different + runs[width:], return_inverse=True)
        different, width = len(values), 2 * width
    starts = np.bincount(runs)[runs] > 1
    # A word is covered if a repeated run starts at most window - 1 words before it.
    begun = np.concatenate([[0], np.cumsum(starts), np.full(window - 1, starts.sum())])
    at = np.arange(len(words))
    return int(np.count_nonzero(begun[at + 1] > begun[np.maximum(at - window + 1, 0)]))


def judge_text(text: str, rules: LineRules) -> tuple:
    """The report on one text, in the order of ``REPORT``."""
    good, cut, seen = [], [], set()
    words, repeats, kept_chars = [], 0, 0
    for line in text.split("\n"):
        own = WORD.findall(line)
        if own:
            repeats += line in seen
            seen.add(line)
            fault = line_fault(line, len(own), rules)
            if fault:
                cut.append(fault)
            else:
                kept_chars += sum(map(len, own))
            words += own
        else:
            fault = None
        if not fault:
            good.append(line)
    chars = sum(map(len, words))
    repeated = repeated_words(words)
    failed = len(words) < rules.min_words or 100 * repeated > round(100 * rules.max_repeated) * len(words)
    lost = 1 - kept_chars / chars if chars else 0.0
    kept = not failed and lost <= rules.max_lost
    return len(words), chars, len(SYMBOL.findall(text)), repeats, repeated, failed, lost, kept, cut, "\n".join(good)


def judge_lines(docs: DataFrame, rules: LineRules = LineRules(), *, text: str = "text", into: str = "line_quality") -> DataFrame:
    """``docs`` with a struct column ``into``: counts, verdict and the text without its failed lines.

    A word is a run of characters other than ASCII white space.
    ``n_dup_lines`` counts lines equal to an earlier one, ``n_repeat_words``
    words in 8-word runs that occur again in the text.  ``base_failed`` says
    that the text is too short or repeats too much; ``kept`` also needs that
    the cut lines held no more than the allowed share of its characters.
    ``cut_lines`` gives each cut line's reason, in order.  A null text counts
    as empty, and an empty one fails.  A column named ``into`` is replaced; all
    others stay.  Every row is judged by itself, so repeated rows get equal reports.
    """

    @F.pandas_udf(REPORT)
    def judged(texts: pd.Series) -> pd.DataFrame:
        columns = [field.split()[0] for field in REPORT.split(", ")]
        return pd.DataFrame([judge_text(t, rules) for t in texts], columns=columns)

    return docs.withColumn(into, judged(text_or_empty(text)))
