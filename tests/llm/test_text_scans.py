"""Scans of single texts against plain statements of their rules. All secrets and personal data are made up."""

import base64
import gzip
import itertools
import math
import re
import time

import numpy as np
import pytest

from vitalstats.llm import boosting, main_text, personal_data, secret_scan
from vitalstats.llm.block_labeller import label
from vitalstats.llm.page_blocks import blocks
from vitalstats.llm.token_counts import Trie


def test_personal_data_follows_the_base_patterns():
    texts = ["a.b@c.example, 1.2.3.4 and 999.1.1.1", "@x a@b a@b.c_x@y.zz", "+1 (415) 555-0100", "", "é a@b.cd",
             "4111 1111 1111 1111", "4111 1111 1111 1112"]
    for text in texts:
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                 if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.base_spans(text) if s[0] in ("email", "ip")] == want
    assert personal_data.base_spans(texts[2]) == [("phone", 0, 17)]
    assert personal_data.base_spans(texts[5]) == [("card", 0, 19)]
    assert personal_data.base_spans(texts[6]) == []


def test_scored_numbers_on_examples_not_seen():
    trees, least = personal_data.model()
    x, y = personal_data.examples(600, seed=99)
    assert np.mean((boosting.predict(trees, x) >= least) == y) > 0.97


def test_numbers_side_by_side_are_all_found():
    fitted = personal_data.model()
    cases = {"call 192.168.0.1 555-123-4567 now": "call [ip] [local_phone] now",
             "call +1 415 555 0100 (415) 555-0101": "call [local_phone] [local_phone]",
             "call 555-123-4567 555-123-4568.": "call [local_phone] [local_phone].",
             "isbn 978-1-234-56789-0": "isbn 978-1-234-56789-0"}
    found = personal_data.find_spans([*cases], fitted)
    assert [personal_data.redact_text(t, s) for t, s in zip(cases, found, strict=True)] == [*cases.values()]


@pytest.mark.parametrize("part", ["(", "+", "(1", "+1(", "1 ", "1.1-", "a@"])
def test_long_rows_of_signs_take_no_squared_time(part):
    text = part * (1_000_000 // len(part))
    start = time.process_time()
    personal_data.candidates(text, [(s, e) for _, s, e in personal_data.base_spans(text)])
    assert time.process_time() - start < 5


def test_redaction_keeps_the_rest():
    assert personal_data.redact_text("to a@b.cd now", [("email", 3, 9)]) == "to [email] now"
    assert personal_data.redact_text("12345", [("x", 0, 3), ("y", 1, 4)]) == "[x]5"


def test_secrets_are_found_below_layers_of_encoding():
    inner = 'password = "hunter2hunter2"'
    packed = base64.b64encode(gzip.compress(inner.encode())).decode()
    twice = "".join(f"%{b:02x}" for b in packed.encode())
    for hidden in (packed, twice):
        text = f"é {hidden} end"
        assert ("encoded_assign", 2, 2 + len(hidden)) in secret_scan.find_spans(text)
    assert secret_scan.find_spans(inner) == [("assign", 0, 26)]
    assert secret_scan.find_spans("") == []


def test_secrets_in_wrapped_base64_and_after_a_path():
    """Keys and texts are made up."""
    secret = 'password = "hunter2hunter2"'
    filler = " ".join(f"{k * 7919 % 1000}" for k in range(200))
    for data in (f"{'x' * 45} {secret} {'y' * 70}".encode(), gzip.compress(f"{filler} {secret}".encode())):
        wrapped = base64.encodebytes(data).decode().strip()
        assert ("encoded_assign", 3, 3 + len(wrapped)) in secret_scan.find_spans(f"é:\n{wrapped}\nend")
    for data in (secret.encode(), gzip.compress(secret.encode())):
        for folder in ("files/", "a/files/", "my-files/", "my_file/"):
            path = folder + base64.b64encode(data).decode()
            assert ("encoded_assign", 0, len(path)) in secret_scan.find_spans(path)


def test_piece_counts_equal_the_best_of_all_segmentations():
    pieces = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"ca"]
    trie = Trie({p: rank for rank, p in enumerate(pieces)})
    for word in map("".join, itertools.chain.from_iterable(itertools.product("abc", repeat=n) for n in range(1, 6))):
        best = (-math.inf, 0)
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            ends = [k + 1 for k, cut in enumerate(cuts) if cut] + [len(word)]
            parts = [word[a:b].encode() for a, b in zip([0, *ends], ends)]
            if all(p in trie.scores for p in parts):
                total = 0.0
                for p in parts:
                    total += trie.scores[p]
                best = max(best, (total, -len(parts)))
        assert trie[word] == -best[1]


@pytest.fixture(scope="module")
def network():
    return main_text.model()


def test_labels_of_pages_not_seen(network):
    pages, labels = main_text.example_pages(150, seed=123)
    found = label(network, pages)
    assert np.mean(np.concatenate(found) == np.concatenate(labels)) > 0.98


def test_main_text_of_a_page(network):
    page = ("<nav><ul><li><a href=/x>Home</a></ul></nav><script>var a='<p>'</script><article><h1>A &amp; B</h1>"
            "<p>One\n two<p>Three.</article><footer>Contact us</footer>")
    assert main_text.extract([page, ""], network) == ["A & B\nOne two\nThree.", ""]
    assert blocks("<p>a<br>b") == [(("p",), "a b", 0)]


def test_custom_tags_and_closed_drawings_hide_no_text():
    for tag in ("<svg-icon name=a></svg-icon>", "<svg/>", '<svg class="a>b" />', "<title-bar></title-bar>"):
        assert [b.text for b in blocks(f"<p>One</p>{tag}<p>Two</p><svg><path/>x</svg><p>Three")] == ["One", "Two", "Three"]
    assert blocks("<main>" + "<div>" * 20 + "x")[0].path == ("main", *["div"] * 20)


@pytest.mark.parametrize("page, texts", [
    ("<p title=it's>Two</p><p>Three</p><p>That's four</p>", ["Two", "Three", "That's four"]),
    ('<p>a <img alt="5" monitor"> b</p><p>c', ["a b", "c"]),
    ('<p class="open>One</p><p>Two', ["One", "Two"]),
    ("<p a = 'x>y' b==c/>One<!-->Two<!-- no --!>", ["OneTwo"]),
    ("1 < 2 <3 > 0", ["1 < 2 <3 > 0"])])
def test_odd_quotes_hide_no_text(page, texts):
    assert [b.text for b in blocks(page)] == texts


@pytest.mark.parametrize("part", ["<a b='", '<p c="', "<a b ", "<svg '", "<p =", "<a b = ", "<!-"])
def test_broken_tags_take_no_squared_time(part):
    start = time.process_time()
    blocks(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 5


@pytest.mark.parametrize("part", ["x", "a/", "/H4sI", "-eJw", "secret", "%zz", "\\\\u12", "0123456789abcdef", "AKIA", "ab\n"])
def test_long_runs_are_scanned_for_secrets_in_one_go(part):
    start = time.process_time()
    secret_scan.find_spans(part * (1_000_000 // len(part)) + " 100%25 \\u0041")
    assert time.process_time() - start < 10
