"""Every text query over small tables with odd rows, against plain Python that states the same result."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from adreach.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Made-up texts: prose with slips, copies, near copies, invented personal data, symbols, number signs, controls, nothing at all."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("aeioubcdfgklmnprstäé") for _ in range(rng.randint(2, 10))) for _ in range(150)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    slip = lambda w: w[:3] + w[4:] if len(w) > 6 and rng.random() < 0.3 else w
    base = prose(130)
    texts = [prose(rng.randint(40, 200)) for _ in range(30)]
    texts += [" ".join(map(slip, t.split(" "))) for t in texts[:12]]
    texts += [base, base, base + " again", base.upper(), "one line here\n" * 5 + prose(60), "a b c " * 40, "word " * 3000]
    texts += [None, None, "", " \n\t ", "½ ²", "① 12", "日本語 𝔘 text", "\x0b\x1c\x85 x y z", "a \"quoted\", 'text' | #1 & <b>$5</b> 100%"]
    texts += [
        "Write to jo.do+x@mail.example.org, or a@b or x@y.z. from 10.000.0.1 and 1.2.3.4.5 not 300.1.1.1 999.1.1.1.1",
        "Cards 4111 1111 1111 1111 and 4111-1111-1111-1112, 41111111111111111111; call +1 (555) 010-9999 or +49 30 1234567.",
        "+1 +123456789012345678 +44.20.7946.0958x 1.1.1.1, user@@host.com user@host..com 0.0.0.0 255.255.255.255",
    ]
    return texts + [prose(2500)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of small tables and their rows by name."""
    folder = tmp_path_factory.mktemp("tables")
    rng = random.Random(2)
    docs = [(7 * i % 101 + i // 101 * 101, t, rng.choice(["aa", "bb", None]), rng.choice(["web", "Web", None, "books"]), len(t or "")) for i, t in enumerate(_texts())]
    pages = [(i, f"http://example.org/{i % 7}", h) for i, h in enumerate(
        ["<p>long é</p>" * 100] * 4 + ["short"] * 3 + [None, "", "<p>long é</p>" * 100 + "x", "y" * 999, "y" * 1000, "y" * 1000, "\r\n\r\nWARC/1.0\r\n" * 90, "\r\n\r\nWARC/1.0\r\n" * 90])]
    vectors = [(i * 3 % 97, [rng.choice([-2.0, -0.25, 0.0, 0.1, 0.3]) + rng.random() / 9 for _ in range(32)], rng.choice([1, 2, None])) for i in range(90)]
    vectors += [(100, None, 1), (101, [None] * 32, 1), (102, [float("nan")] + [0.0] * 31, 1), (103, [float("inf")] + [0.0] * 31, 1), (104, vectors[0][1], 1), (105, vectors[0][1], 1)]
    labels = [(d[0], 1, int("again" in (d[1] or ""))) for d in docs[::2]]
    chats = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 2, "user", "bye"), (3, 0, None, None)]
    held = {
        "documents": (docs, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "pages": (pages, "page_id bigint, url string, html string"),
        "embeddings": (vectors, "vec_id bigint, embedding array<float>, label int"),
        "labels": (labels, "doc_id bigint, quality int, toxic int"),
        "conversations": (chats, "conv_id bigint, turn int, role string, text string"),
    }
    for name, (rows, schema) in held.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder), {name: rows for name, (rows, _) in held.items()}


@pytest.fixture(scope="module")
def empty(spark, tables, tmp_path_factory):
    """The same tables without rows."""
    folder = tmp_path_factory.mktemp("empty")
    for name in tables[1]:
        spark.read.parquet(f"{tables[0]}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


EVERY = (queries.repetition_rules, queries.maximal_conversations, queries.document_toxicity, queries.simhash_groups, queries.document_languages,
         queries.edited_fingerprints, queries.source_mixture, queries.archived_pages, queries.document_pieces, queries.document_identifiers,
         queries.embedding_codes, queries.packed_documents, queries.spelling_variants, corpus_pipeline.run)


@pytest.mark.parametrize("query", EVERY, ids=lambda q: q.__name__)
def test_empty_tables_give_no_rows(spark, empty, query):
    assert query(spark, empty).count() == 0


def by_id(rows) -> dict:
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_repetition_rules(spark, tables):
    found = by_id(queries.repetition_rules(spark, tables[0]).collect())
    assert found.keys() == {d[0] for d in tables[1]["documents"]}
    for doc_id, text, *_ in tables[1]["documents"]:
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines, seen, equal = (text or "").split("\n"), set(), 0
        for line in lines:
            equal += bool(WORD.search(line)) and line in seen
            seen.add(line)
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), equal, len(repeated), failed), text
        assert not (failed and r.kept)


def test_simhash_groups(spark, tables):
    docs = tables[1]["documents"]

    def fingerprint(text: str | None) -> int:
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = WORD.findall(small)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {d[0]: fingerprint(d[1]) for d in docs}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    found = queries.simhash_groups(spark, tables[0]).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_document_languages(spark, tables):
    found = by_id(queries.document_languages(spark, tables[0]).collect())
    for doc_id, text, *_ in tables[1]["documents"]:
        r = found[doc_id]
        assert r.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, text or ""))), text


def test_edited_fingerprints(spark, tables):
    docs = sorted(tables[1]["documents"], reverse=True, key=lambda d: d[0])
    found = by_id(queries.edited_fingerprints(spark, tables[0]).collect())
    prints = {}
    for (doc_id, text, *_), after in zip(docs, docs[1:] + docs[:1]):
        text, half, r = text or "", len(text or "") // 2, found[doc_id]
        edited = text[:len(text) - half] + (after[1] or "")[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for one, made in ((text, r.fingerprint), (edited, r.edited_fingerprint)):
            assert prints.setdefault(one, made) == made
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert r.near_edited == 1 if text == edited else True


def test_source_mixture(spark, tables):
    docs = tables[1]["documents"]
    sizes = {d[0]: len(WORD.findall(d[1] or "")) for d in docs}
    sources = sorted({d[3] for d in docs}, key=lambda s: (s is None, s))
    total = {s: sum(sizes[d[0]] for d in docs if d[3] == s) for s in sources}
    target, weight = {}, {s: i % 3 + 1 for i, s in enumerate(sources)}
    while True:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in sources if o not in target) for s in sources if s not in target}
        full = {s: 3 * total[s] for s in share if share[s] > 3 * total[s]}
        if not full:
            break
        target |= full
    target |= share
    found = by_id(queries.source_mixture(spark, tables[0]).collect())
    taken = collections.Counter()
    for doc_id, _, _, source, _ in docs:
        r = found[doc_id]
        assert (r.size, r.source_size) == (sizes[doc_id], total[source]) and r.target == pytest.approx(target[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    for s in sources:
        assert taken[s] == pytest.approx(target[s], rel=0.02, abs=20)
    assert found == by_id(queries.source_mixture(spark, tables[0]).collect())


def test_archived_pages(spark, tables):
    found = by_id(queries.archived_pages(spark, tables[0]).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect())
    payloads = {p[0]: (p[2] or "").encode() for p in tables[1]["pages"]}
    for page_id, payload in payloads.items():
        first = max(i for i, p in payloads.items() if p == payload) if len(payload) >= 1000 else page_id
        assert found[page_id][1:] == (len(payload), hashlib.sha1(payload).hexdigest(), *(("response", None) if first == page_id else ("revisit", first)))


def test_document_identifiers(spark, tables):
    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d // 10 + d % 10 for d in doubled) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    found = by_id(queries.document_identifiers(spark, tables[0]).collect())
    for doc_id, text, *_ in tables[1]["documents"]:
        base = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(form, text or "") if good(m[0])] for kind, (form, good) in forms.items()}
        r, listed = found[doc_id], sum(base.values(), [])
        assert tuple(r[1:5]) == tuple(map(len, base.values())), text
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert {*listed} <= {*r.spans.split(",")}


def test_document_toxicity_without_labels(spark, tables, tmp_path):
    """Without any label the score says nothing; with one kind of label it says that kind."""
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    for name, labels, expected in (("none", [], 0.5), ("toxic", [(d[0], 0, 1) for d in tables[1]["documents"]], 1), ("clean", [(d[0], 0, 0) for d in tables[1]["documents"]], 0)):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        found = queries.document_toxicity(spark, f"{tmp_path}/{name}").collect()
        assert len(found) == len(tables[1]["documents"])
        assert all(abs(r.score - expected) < 0.1 and r.predicted == (r.score >= 0.5) for r in found)
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)


def test_embedding_codes(spark, tables):
    kept = sorted((v, e, label) for v, e, label in tables[1]["embeddings"] if e and None not in e and np.isfinite(e).all())
    parts = np.floor(256 * np.array([e for _, e, _ in kept], np.float32).astype(float)).astype(int).reshape(len(kept), 16, 2)
    books = parts[:64].copy()
    nearest = lambda: ((parts[:, None] - books[None]) ** 2).sum(-1).argmin(axis=1)
    for _ in range(2):
        chosen = nearest()
        for p in range(16):
            for e in {*chosen[:, p]}:
                own = parts[chosen[:, p] == e, p]
                books[e, p] = own.sum(axis=0) // len(own)
    chosen = nearest()
    error = ((parts - books[chosen, np.arange(16)]) ** 2).sum(axis=(1, 2))
    by_label = collections.Counter()
    for (_, _, label), e in zip(kept, error):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(str(x) for p in range(16) for x in books[:, p].ravel()).encode()).hexdigest()
    found = sorted(tuple(r) for r in queries.embedding_codes(spark, tables[0]).collect())
    assert found == [(v, "".join(f"{c:02x}" for c in row), e, by_label[label], digest) for (v, _, label), row, e in zip(kept, chosen, error)]


def test_packed_documents(spark, tables):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = queries.packed_documents(spark, tables[0]).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    total = 0
    for doc_id, text, *_ in tables[1]["documents"]:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        total += len(ids)
        first = (len(ids) - 1) % 1024 + 1
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            r = pieces.pop((doc_id, k))
            assert (r.start, r.length, r.ids_crc32) == (a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
    assert not pieces
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 1024
    assert len(sequences) <= -(-total // 1024) * 1.05 + 1


def test_spelling_variants(spark, tables):
    counts = collections.Counter()
    for doc_id, text, *_ in tables[1]["documents"]:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            mark = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run if mark % 199 else run[:mark % len(run)] + run[mark % len(run) + 1:]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    shorter = lambda w: {w[:i] + w[i + 1:] for i in range(len(w))}
    near = lambda a, b: (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1) or a in shorter(b) or b in shorter(a)
    around = {w: [o for o in words if near(w, o)] for w in words}
    form = {w: f for w in words if around[w] and words[f := min(around[w], key=lambda o: (-words[o], o))] >= 5 * words[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    found = {r.word: tuple(r)[1:] for r in queries.spelling_variants(spark, tables[0]).collect()}
    assert form and found == {w: (form.get(w), root(w), words[w], len(around[w]), words.get(form.get(w))) for w in words}


def test_pipeline(spark, tables):
    found = corpus_pipeline.run(spark, tables[0])
    texts = {d[0]: d[1] for d in tables[1]["documents"]}
    kept = {r.doc_id for r in found.collect()}
    assert kept and all(len(WORD.findall(texts[i] or "")) >= 50 for i in kept)
    copies = {i for i, t in texts.items() if t and t.lower() == next(t for t in texts.values() if t and texts and t.endswith(" again")).removesuffix(" again").lower()}
    assert len(kept & copies) <= 1
    assert found.where(~F.col("exact")).count() == 0
