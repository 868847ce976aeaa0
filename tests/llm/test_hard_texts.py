"""Very long and malformed texts, made up for the tests."""

from __future__ import annotations

import os
import time

import pytest

from searchframe.llm import extraction, token_counts
from searchframe.llm.labelled_pages import labelled_pages

FIRST, INNER, LAST = ("First sentence of the story, long enough to be one.", "Inner text stays here in the story.",
                      "The last sentence of the story ends it here.")
PAGE = ("<body><nav><a href=x>Home</a></nav><article><p>{}</p>{{}}<p>{}</p></article><footer>Imprint</footer></body>").format(FIRST, LAST)


@pytest.fixture(scope="module")
def model():
    return extraction.PageModel(labelled_pages())


@pytest.mark.parametrize("broken", [
    f"<p title='it's fine'>{INNER}</p>", f'<p class="x>{INNER}</p>', f'<p data-x="a > b">{INNER}</p>', f"<p>{INNER}<object data=x></p>",
    f"<p>{INNER}</p><svg><path d='x'>", f"<svg><svg><text>no</text></svg><text>no</text></svg><p>{INNER}</p>",
    f"<video><p>Your player is too old for this.</p></video><p>{INNER}</p>", f"<p>{INNER}</p><a <b", f"<div><canvas></div><p>{INNER}</p><canvas></canvas>"])
def test_articles_survive_broken_markup(model, broken):
    assert model.main_text(PAGE.format(broken)).split("\n") == [FIRST, INNER, LAST]


def test_time_is_in_proportion_to_the_page(model):
    for part in ("<a ", "<!", "<object>", '<p class="x', "='", "<svg>", '<b ="', "<!--"):
        took = []
        for size in (250_000, 1_000_000):
            start = time.process_time()
            model.main_text(part * (size // len(part)))
            took.append(time.process_time() - start)
        assert took[1] < 10 * took[0] + 1


def test_counts_of_long_white_space_are_exact():
    encoding = token_counts.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANK_FILE))
    for text in ("a" + " " * 30_000 + "b", "x" + "\n" * 20_001 + " y", " " * 15_000, "a" + " \t" * 9_000 + "\x1cb" + " " * 12_000 + "1", "plain text"):
        assert token_counts.count_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    for sign in " \na":
        assert token_counts.count_tokens(encoding, "x" + sign * 1_000_000 + "b") > 1
