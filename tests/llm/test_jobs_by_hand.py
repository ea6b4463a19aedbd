"""The text jobs against plain Python on the smallest tables and on rows made up for the tests."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from casetally.llm import jobs, lengths, simhash
from casetally.llm.tokens import PieceEncoder, tokenizer_json

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Made-up rows: nulls, empty and wordless texts, copies, long words and symbols.
ODD_TEXTS = [None, "", " \n\t", "one", "One two", "one two", "a b c a b c a b c", "a b c a b c a b c", "x" * 5000,
             "É è ß İ 'tis it's <|endoftext|> 12a ﬁ x \x1c y", "line one\nline one\n\n \nline\r\none", "AKIA" + "B2" * 9 + " hunter",
             "ToKen: \"abcde\" secret = 'abcdef' password=token=abcdefg api-key=zzzzzzz api_key:zzzzzzz", "0123456789abcdef01234567 " * 3,
             "the quick brown fox jumps over the lazy dog " * 40, "\U0001F600 passwd=abc.def/1 \U0001F600"]


@pytest.fixture(scope="module")
def root(spark, data_dir, tmp_path_factory):
    """The smallest tables with the made-up rows added to the documents."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    more = [(1_000_000 + i, text, None if i % 3 else "en", None if i % 2 else "src0", None) for i, text in enumerate(ODD_TEXTS)]
    docs.unionByName(spark.createDataFrame(more, docs.schema)).repartition(3).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "pages", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r[0]: r[1] or "" for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def token_ids(texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json())
    return {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}


def test_length_totals(spark, root, token_ids):
    sizes = [len(ids) for ids in token_ids.values()]
    rows = {r.n_tokens: r for r in jobs.token_length_totals(spark, root).collect()}
    assert {n: r.n_docs for n, r in rows.items()} == Counter(sizes)
    for limit, row in rows.items():
        assert row.docs_longer == sum(n > limit for n in sizes) and row.docs_within == len(sizes) - row.docs_longer
        assert row.tokens_truncated_to == sum(min(n, limit) for n in sizes)
        assert row.total_tokens == sum(sizes) == row.tokens_truncated_to + row.tokens_lost


def test_each_word_is_encoded_once():
    """Capitals, punctuation and any white space around a word don't make it a new one."""
    encoder = PieceEncoder(tokenizer_json())
    text = "word Word, WORD.\nWord\tword!\r\nother\x0bword\x0cOther."
    _, ids = encoder.lengths_and_ids(pa.array([text]))
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.known.keys() == {"", "word", "other", ",", ".", "!"}


def test_length_totals_of_nothing(spark):
    none = lengths.totals_by_limit(lengths.length_histogram(spark.createDataFrame([(None,)], "n_tokens long")))
    assert none.count() == 0 and none.columns[0] == "n_tokens"


def test_packed_sequences(spark, root, token_ids):
    rows = jobs.packed_sequences(spark, root).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == token_ids.keys()
    for doc, ids in token_ids.items():
        ids = np.array([*ids, 0], dtype="<u4")
        pieces = [(k, start, len(ids[start:start + 2048]), zlib.crc32(ids[start:start + 2048].tobytes()))
                  for k, start in enumerate(range(0, len(ids), 2048))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[doc]) == pieces
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 2048) * 1.02 + 1


def fingerprint(text: str, words: int = 3) -> int:
    parts = text.encode().lower().split()
    shingles = [b" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], bits: int) -> dict[int, int]:
    found: dict[int, int] = {}
    for start in sorted(prints):
        todo = [start] if start not in found else []
        while todo:
            one = todo.pop()
            found[one] = start
            todo += [o for o in prints if o not in found and (prints[o] ^ prints[one]).bit_count() <= bits and not found.__setitem__(o, start)]
    return found


def test_near_duplicates(spark, root, texts):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    groups = components(prints, 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_documents(spark, root).collect()}
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_crowded_segments_link_the_same_fingerprints(spark, crowd):
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 1 << 63, 6)
    prints = {int(s) ^ (1 << int(rng.integers(63))) ^ (1 << int(rng.integers(63))) ^ (int(rng.integers(2)) << 5) for s in seeds for _ in range(25)}
    want = components({p: p for p in prints}, 2)
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {p: p for p in prints} | {r.node: r.component for r in simhash.connected_components(
        simhash.close_fingerprints(frame, 2, crowd)).collect()}
    assert got == want


def words_in_repeats(words: list[str]) -> int:
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    return len({i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)})


def test_judged_documents(spark, root, texts):
    for r in jobs.judged_documents(spark, root).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        repeated = words_in_repeats(words)
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert r.kept == (not r.base_failed and r.rule is None)


ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def test_credential_spans(spark, root, texts):
    found = 0
    for r in jobs.credential_spans(spark, root).collect():
        text = texts[r.doc_id]
        assign = [m for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        access = [m for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        digits = [m for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        assert (r.n_assign, r.n_access, r.n_hex) == (len(assign), len(access), len(digits))
        base = sorted((m.start(), k, m.end()) for k, ms in enumerate((assign, access, digits)) for m in ms)
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in base)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert {*filter(None, listed.split(","))} <= {*r.spans.split(",")}
        found += len(base)
    assert found


def test_page_texts(spark, root):
    import html
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    for r in jobs.page_texts(spark, root).collect():
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        want = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article)).split())
        assert r.text == want and r.n_chars == len(want)


def test_judged_pages(spark, root):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    for r in jobs.judged_pages(spark, root).collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", pages[r.page_id] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [rule for rule in jobs.URL_RULES if (host + "/").endswith("." + rule.split("/")[0] + "/") or host == rule.split("/")[0]]
        fits = [rule for rule in fits if path.startswith(rule[rule.index("/"):])]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, jobs.URL_RULES.get(rule, "allow"))


def test_filter_finds_pairs_among_many_fingerprints(spark):
    """With random fingerprints no key is crowded: each close pair is linked itself, and nothing else is."""
    rng = np.random.default_rng(8)
    base = rng.integers(-(1 << 63), 1 << 63, 60_000, dtype=np.int64)
    flips = (np.int64(1) << rng.integers(0, 63, 300)) | (np.int64(1) << rng.integers(0, 63, 300))
    table = spark.createDataFrame(pa.table({"fingerprint": np.concatenate([base, base[:300] ^ flips])}).to_pandas()).distinct()
    links = {(r.a, r.b) for r in simhash.close_fingerprints(table, 2, crowd=3).collect()}
    assert links == {tuple(sorted((int(a), int(a ^ f)))) for a, f in zip(base[:300], flips)}
