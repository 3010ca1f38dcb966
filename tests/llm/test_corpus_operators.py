"""Corpus operators on small made-up rows: brute force, exact round trips, held-out accuracy and odd input."""

from __future__ import annotations

import gzip
import hashlib
import math
import os
import random
import re
import textwrap
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerline.llm import archive, byte_pairs, licences, mixing, near_copies, neighbours, prediction, quality, token_files, toxicity

WORD = re.compile("[^\x20\x09-\x0D]+")
# The extra columns are named like columns that the operators make.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kind string, size string, words string"


def made_up(seed: int = 1) -> list[tuple]:
    """Made-up documents: plain ones, near and exact copies, and odd ones."""
    dice = random.Random(seed)
    vocabulary = ["".join(dice.choices("abcdeilmnorstu", k=dice.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(dice.choices(vocabulary, k=dice.randint(60, 200))) + ".\n" for _ in range(60)]
    for text in texts[:8]:
        words = text.split()
        words[dice.randrange(len(words))] = "changed"
        texts += [text, " ".join(words)]
    texts += [None, "", " \n\t", "one", "one two", "one two", "été à la\x0bmer\n\nété à la\x0bmer\n", "x " * 3000, "\U0001f600  　 'll  "]
    return [(i, t, "xx", [None, "a", "b"][i % 3], len(t or ""), "k", "s", "w") for i, t in enumerate(texts)] + [(0, texts[0], "xx", None, 1, "k", "s", "w")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_equal_a_plain_count(docs, nothing):
    def plain(text):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    judged = quality.judge(quality.measure(docs)).collect()
    assert len(judged) == docs.count()
    for row in judged:
        m = row.measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == plain(row.row.text)
        assert row.verdict.kept <= (m.n_words >= 50 and 2 * m.n_repeat_words <= m.n_words)
    assert quality.keep_good(docs).columns == docs.columns and quality.keep_good(nothing).count() == 0


def test_votes_single_out_a_rare_kind_of_bad_documents():
    good = quality.fit_votes([((1, 1, 1), 900), ((-1, 1, 1), 40), ((1, -1, -1), 60)], 3)
    assert good[0] > 0.9 and max(good[1:]) < 0.5


def test_toxicity_finds_new_forms_of_known_stems(spark):
    dice = random.Random(2)
    plain = ["".join(dice.choices("aeioulnrst", k=5)) for _ in range(300)]
    rows = []
    for i in range(400):
        words = dice.choices(plain, k=60)
        if i % 4 == 0:  # a made-up insult with an ending of its own
            words[7], words[30] = ("zzgkk" + "".join(dice.choices("aeiou", k=3)) for _ in range(2))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.drop("text"), F.col("doc_id") < 300)
    scores = {r.doc_id: r.toxicity for r in toxicity.toxicity(table, model).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[300:])
    assert 0 <= scores[900] == scores[901] < 0.5
    empty = toxicity.fit(table.limit(0), table.limit(0))
    assert toxicity.toxicity(table, empty).where("toxicity between 0 and 0.5").count() == 402


def test_mix_takes_what_the_weights_say(docs, nothing):
    numbered = mixing.number_documents(docs)
    sources = mixing.plan_sources(numbered).collect()
    assert sum(s.target for s in sources) == pytest.approx(sum(s.source_size for s in sources))
    mixed = mixing.mixed_documents(docs)
    taken = Counter()
    for row in mixed.collect():
        taken[row.source] += len(WORD.findall(row.text))
    for s in sources:
        assert taken[s.source[1:] or None] == pytest.approx(s.target, abs=2 * mixing.BLOCK_WORDS)
    again = mixing.mixed_documents(docs.repartition(5))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, mixed.collect()))
    assert mixed.columns == docs.columns and mixing.mixed_documents(nothing).count() == 0


def test_likelihood_ratios_equal_a_plain_kneser_ney_model():
    dice = random.Random(8)
    counts = Counter()
    for _ in range(300):
        word, toxic = "".join(dice.choices("abcé", k=dice.randint(1, 7))).encode(), dice.random() < 0.4
        marked = b" " + word + b" "
        counts.update((marked[max(0, i - toxicity.HISTORY) : i + 1], toxic) for i in range(1, len(marked)))
    known = {w for w, _ in counts}
    continued = known | {w[i:] for w in known for i in range(1, len(w))}
    ways = Counter(w[1:] for w in continued if len(w) > 1)

    def shared(w):
        if not w:
            return 1 / sum(len(x) == 1 for x in ways)
        same = [n for x, n in ways.items() if len(x) == len(w) and x[:-1] == w[:-1]]
        return (max(ways[w] - toxicity.DISCOUNT, 0) + toxicity.DISCOUNT * len(same) * shared(w[1:])) / sum(same) if same else shared(w[1:])

    def chance(w, toxic):
        same = [n for (x, kind), n in counts.items() if kind == toxic and len(x) == len(w) and x[:-1] == w[:-1]]
        return (max(counts[w, toxic] - toxicity.DISCOUNT, 0) + toxicity.DISCOUNT * len(same) * shared(w[1:])) / sum(same) if same else shared(w[1:])

    packed = sorted((int.from_bytes(w, "big"), w) for w in known)
    model = toxicity.kneser_ney_ratios(np.array([p for p, _ in packed]), *(np.array([counts[w, kind] for _, w in packed]) for kind in (True, False)))
    assert np.allclose(model.seen, [math.log(chance(w, True) / chance(w, False)) for _, w in packed])
    windows, word = toxicity.byte_windows([b"ab", b"", b"abcabc"])
    assert windows[:3].tolist() == [int.from_bytes(w, "big") for w in (b" a", b" ab", b" ab ")] and word.tolist() == [0] * 3 + [1] + [2] * 7
    assert windows[-1] == int.from_bytes(b"bcabc ", "big")


def test_similar_texts_equal_all_pairs_compared(docs, nothing):
    rows = docs.collect()
    sets = []
    for row in rows:
        words = (row.text or "").encode().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
    want = Counter((row.doc_id, links[i]) for i, row in enumerate(rows))
    assert Counter((r.row.doc_id, r.links) for r in near_copies.join_similar(docs).collect()) == want
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.where("text is null or trim(text) = ''").count() >= 2
    assert near_copies.drop_near_copies(nothing).count() == 0


def test_partial_matching_is_a_distribution_and_adapts(docs, nothing):
    counts = Counter(n for text in ("abba abab ba", "ab") for n in prediction.windows(prediction.tokens(text)).tolist())
    contexts = [int.from_bytes(c, "big") for c in (b"\n\n\n\n", b" aba", b"zzab", b"zzzz")]
    every = {context << 8 | byte: 0 for context in contexts for byte in range(256)} | counts
    chances = {r.node: r.chance for r in prediction.window_chances(docs.sparkSession.createDataFrame([*every.items()], "node long, count long")).collect()}
    for context in contexts:
        assert sum(10 ** chances[context << 8 | byte] for byte in range(256)) == pytest.approx(1, abs=1e-6)
    texts = docs.withColumn("training", F.col("doc_id") % 2 == 0)
    scored = {r.doc_id: r for r in prediction.score(texts, prediction.fit(texts), ("doc_id", "text")).collect()}
    assert len(scored) == docs.count() - 1 and all(r.score < 0 for r in scored.values())
    repeated = next(r for r in scored.values() if r.text and r.text.startswith("x x x"))
    assert repeated.n_tokens == 3001 and repeated.score > repeated.base_score
    none = nothing.withColumn("training", F.lit(True))
    assert prediction.score(none, prediction.fit(none), ("doc_id",)).count() == 0


def test_scores_come_from_running_text_however_little_is_at_hand(spark, monkeypatch):
    texts = ["the cat sat on the mat", "the dog sat on the cat", "a cat the mat sat on", "x" * 900, "the the the quokka the quokka"]
    counts: Counter = Counter()
    for text in texts[:3]:
        marked = b"\n\n\n\n" + text.encode() + b" \n"
        counts.update(marked[i - n : i + 1] for i in range(4, len(marked)) for n in range(5))

    def chance(context, byte):
        shorter = (lambda b: chance(context[1:], b)) if context else (lambda b: 1 / 256)
        after = {n[-1]: c for n, c in counts.items() if n[:-1] == context}
        if byte in after:
            return after[byte] / (sum(after.values()) + len(after))
        return shorter(byte) * (len(after) / (sum(after.values()) + len(after)) / (1 - sum(map(shorter, after))) if after else 1)

    def plain(text):
        marked, total, seen = b"\n\n\n\n", 0.0, []
        for word in [*text.encode().split(), b""]:
            spelled = 0.0
            for byte in word + (b" " if word else b"\n"):
                spelled += math.log10(chance(marked[-4:], byte))
                marked += bytes([byte])
            own = prediction.ADAPT * len(seen) / (len(seen) + prediction.ADAPT_WORDS)
            share = own * seen.count(word) / max(len(seen), 1)
            total += math.log10(share + (1 - own) * 10**spelled) if share else math.log10(1 - own) + spelled
            seen.append(word)
        return total

    table = spark.createDataFrame([(i, t, i < 3) for i, t in enumerate(texts)], "doc_id long, text string, training boolean")
    model = prediction.fit(table)
    for at_hand in (1 << 18, 5):
        monkeypatch.setattr(prediction, "FREQUENT_WINDOWS", at_hand)
        monkeypatch.setattr(prediction, "FREQUENT", at_hand)
        found = {r.doc_id: r.score for r in prediction.score(table, model, ("doc_id",)).collect()}
        assert found == pytest.approx({i: plain(t) for i, t in enumerate(texts)})


def test_ids_equal_those_of_the_library_and_decode_to_the_text(docs, nothing):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_pairs.encode(nothing, ranks).count() == 0


def test_pages_stored_without_their_chunks_keep_their_text():
    for page in (b"2024\nfirst line", b"2024\r\nfirst line", b"5\napples and pears", b"5\r\napples and pears", b"", b"beef"):
        assert archive.join_chunks(page) == page
    assert archive.join_chunks(b"5\r\napple\r\n3;x=y\r\n, p\r\n0\r\n\r\n") == b"apple, p"
    assert archive.join_chunks(b"5\r\napple\r\n30\r\ncut o") == b"applecut o"


def test_unclosed_tags_take_no_longer():
    start = time.monotonic()
    for part in ("<!-- a ", "<script x ", "<title ", "<title>", "<", "<p ", "<head><!--", "</script "):
        page = part * (1_000_000 // len(part))
        archive.visible_text(page), archive.title_of(page)
    assert time.monotonic() - start < 8
    assert archive.visible_text("a<!-- b --><script>c</script >d<SCRIPT>e</script><p>f<!-- g<b>h</b> < i") == "a d\nfh < i"


def test_long_words_equal_those_of_the_library():
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    dice = random.Random(5)
    for letters, length in (("ab", 65), ("aaab", 300), ("etaoinshr", 5000), ("\u4e00\u4e01\u4e8c\u6f22", 10_000), ("-=", 30_000), ("aaaaaaaaab", 2000)):
        word = "".join(dice.choices(letters, k=length))
        assert byte_pairs.merge_rare(word.encode(), ranks) == library.encode_ordinary(word)


def test_words_are_forgotten_within_their_memory(monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 20_000)
    words = byte_pairs._Words({bytes([i]): i for i in range(256)}, {"a": b"frequent"})
    assert words["a"] == b"frequent"
    for i in range(2000):
        assert words[str(i % 70)] == b"".join(ord(c).to_bytes(4, "little") for c in str(i % 70))
        assert len(words) + len(words.older) < 100


def test_token_files_equal_a_plain_split(spark, scratch):
    dice, want = random.Random(3), []
    for n, name in ((0, "empty"), (50, "a"), (333, "b")):
        ids = [dice.choice([7, 7, 1, 2, 3, 4]) for _ in range(n)]
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(np.array(ids, "<u2").tobytes())
        start = 0
        for number, part in enumerate("".join(map(str, ids)).split("7")):
            if start + len(part) < n or part:
                want.append((name, number, start, len(part), start + len(part) < n))
            start += len(part) + 1
    found = token_files.count_tokens(spark, scratch, separator=7, block_tokens=5).collect()
    assert sorted((os.path.basename(r.file), *r[1:]) for r in found) == sorted(want)


def test_archive_records_refer_to_their_response(spark):
    body = "<html><head><title>A &amp; B</title></head><script>no</script><p>Café<p>two  words</html>".encode("latin-1")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nServer: s\r\n\r\n" + body
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Target-URI: http://e.example/\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(http), http)
    # Made-up records: one whole response, and four that give nothing.
    rows = spark.createDataFrame([(record,), (None,), (b"",), (b"\xff\x00",), (record.replace(b"response", b"request"),)], "record binary")
    metadata, text = sorted(archive.derived_records(rows).collect(), key=lambda r: r.record_type, reverse=True)[::1][:2]
    assert {metadata.refers_to, text.refers_to} == {"<urn:x:1>"} and "title: A & B" in metadata.block and "http-server: s" in metadata.block
    assert text.block == "Café\ntwo words" and text.source_digest == archive.digest(body)
    head, _, block = archive.to_warc(text).partition(b"\r\n\r\n")
    fields = dict(archive.headers(head))
    assert block[: int(fields["content-length"])].decode() == text.block and fields["warc-block-digest"] == archive.digest(text.block.encode())
    assert hashlib.sha1(body).digest_size == 20


def test_neighbours_equal_brute_force(spark):
    points = np.random.default_rng(4).normal(size=(900, 12))
    points[500:700] = points[3]  # a crowd of equal vectors
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [1.0, None]), (1004, [1.0, 2.0])]
    vectors = neighbours.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = defaultdict(dict)
    for r in neighbours.nearest(neighbours.index(vectors, shard_size=300), vectors.where("vec_id % 20 = 0")).collect():
        found[r.query_id][r.rank] = r.vec_id
    hits = total = 0
    for query in range(0, 900, 20):
        apart = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        want = np.lexsort((np.arange(900), apart))[:10]
        hits, total = hits + len({*want.tolist()} & {*found[query].values()}), total + 10
    assert hits >= 0.9 * total and sorted(found[500].values())[:2] == [3, 501]
    assert neighbours.nearest(neighbours.index(vectors.limit(0)), vectors.limit(0)).count() == 0


def test_every_template_is_found_and_nothing_else(spark, docs):
    notices = [(1000 + i, f"Some words before.\n{text}\nAnd after.") for i, (_, text) in enumerate(licences.TEMPLATES)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([*notices, (2000, "Their permission to license plates was copyright news.")], "doc_id long, text string"))
    found = {r.row.doc_id: (r.paragraph, r.family) for r in licences.find_notices(table).collect()}
    assert found == {1000 + i: (1, family) for i, (family, _) in enumerate(licences.TEMPLATES)}


def test_wrapped_notices_are_found(spark, docs):
    # Each template as it stands in a made-up source file: wrapped, behind comment signs.
    wrapped = ["\n".join(f" * {line}" for line in textwrap.wrap(text, width)) for width in (72, 30) for _, text in licences.TEMPLATES]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, f"Some words before.\n{text}\nAnd after.") for i, text in enumerate(wrapped)], "doc_id long, text string"))
    found = sorted((r.row.doc_id, r.family) for r in licences.find_notices(table).collect())
    assert found == [(1000 + i, family) for i, (family, _) in enumerate(licences.TEMPLATES * 2)]


def test_large_token_files_are_read_in_parts(spark, scratch):
    ids = np.arange(1000) % 10
    with open(os.path.join(scratch, "a b%20c"), "wb") as file:
        file.write(ids.astype("<u2").tobytes())
    limit = "spark.sql.sources.binaryFile.maxLength"  # of a file that is read as one row
    spark.conf.set(limit, "100")
    try:
        found = token_files.count_tokens(spark, scratch, separator=9, block_tokens=7).collect()
    finally:
        spark.conf.unset(limit)
    assert sorted(r[1:] for r in found) == [(i, 10 * i, 9, True) for i in range(100)]


def test_files_of_a_store_that_only_spark_reads_are_counted(spark, scratch, monkeypatch):
    with open(os.path.join(scratch, "a"), "wb") as file:
        file.write((np.arange(100) % 10).astype("<u2").tobytes())
    monkeypatch.setattr(token_files, "_readable", lambda file: False)
    found = token_files.count_tokens(spark, scratch, separator=9, block_tokens=7).collect()
    assert sorted(r[1:] for r in found) == [(i, 10 * i, 9, True) for i in range(10)]


def test_archive_keeps_all_headers_and_decodes_bodies():
    page = "<title>T</title><p>Caf\u00e9 and more".encode() * 50
    text = archive.visible_text(page.decode())

    def chunked(body):
        return b"".join(b"%x;a=b\r\n%b\r\n" % (len(p), p) for p in (body[:9], body[9:])) + b"0\r\n\r\n"

    packed, raw = gzip.compress(page), zlib.compress(page)[2:-4]
    brotli = pa.compress(page, "brotli", asbytes=True)
    # Made-up responses: coded in several ways, and one that is stored decoded.
    for coding, body in (
        (b"Transfer-Encoding: chunked", chunked(page)), (b"Content-Encoding: gzip", packed), (b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked(packed)),
        (b"Content-Encoding: deflate", raw), (b"Content-Encoding: br", brotli), (b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page),
    ):
        http = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n%b\r\n\r\n%b" % (coding, body)
        record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-IP-Address: 192.0.2.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(http), http)
        metadata, conversion = (row[-1] for row in archive.derive(record))
        assert conversion == text
        assert {"http-set-cookie: a=1", "http-set-cookie: b=2", "warc-ip-address: 192.0.2.1", "title: T"} <= {*metadata.split("\r\n")}


def test_neighbour_search_is_spread_by_shard(spark):
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(np.random.default_rng(5).normal(size=(60, 4)))]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    graphs = neighbours.index(vectors, shard_size=20)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = neighbours.nearest(graphs, vectors)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"hashpartitioning\(width#\d+L?, shard#\d+L?,", plan)) == 2


def test_unlisted_licences_are_unknown(spark, docs):
    # Made-up files with notices of licences that have no template, a whole known text, and ordinary sentences.
    texts = [
        "This program and the accompanying materials are made available under the terms\nof the Eclipse Public License v1.0 which accompanies this distribution.",
        "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\nfreely, subject to the following restrictions:",
        f"{textwrap.fill(licences.TEMPLATES[2][1] + ' (the Software), ' + licences.FURTHER[0].split(':')[0], 72)}:\n\nThe above copyright notice and this permission notice shall be included in\nall copies or substantial portions of the Software.",
        "The museum needs permission from the owner to show the painting.", "Fishing without a licence is a crime here.",
    ]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, f"Some words before.\n\n{text}\n\nAnd after.") for i, text in enumerate(texts)], "doc_id long, text string"))
    found = sorted((r.row.doc_id, r.family) for r in licences.find_notices(table).collect())
    assert found == [(1000, "unknown"), (1001, "unknown"), (1002, "MIT")]


def test_common_notices_are_named(spark, docs):
    # Made-up files that each hold one usual notice between two ordinary paragraphs.
    header = "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {}\nPublic License as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version."
    expected = {
        header.format("Lesser General", "2.1"): "LGPL-2.1", header.format("Affero General", "3"): "AGPL-3.0", header.format("General", "2"): "GPL-2.0",
        "SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "License: GPL-3.0": "GPL-3.0", "License: BSD-3-Clause": "BSD", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "This is free and unencumbered software released into the public domain": "Unlicense",
        "The code is licensed under the BSD 3-Clause License": "BSD",
    }
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, f"Some words before.\n\n{text}\n\nAnd after.") for i, text in enumerate(expected)], "doc_id long, text string"))
    for same in (table, table.repartition(7, "text")):
        found = licences.find_notices(same).select("row.doc_id", "family").collect()
        assert sorted(found) == [(1000 + i, family) for i, family in enumerate(expected.values())]


def test_every_template_holds_a_marking_word():
    assert all(re.search(licences.MARKS, template) for _, template in licences.TEMPLATES)


def test_tables_without_notices(nothing, docs):
    assert licences.find_notices(nothing).count() == licences.find_notices(docs).count() == 0


def test_licence_classifier_learns_from_every_line(spark, monkeypatch):
    # Made-up documents: all lines count, however many there are, and equal ones by their number.
    table = spark.createDataFrame([(f"apples and pears in basket {i}\nthe use of this file is up to you\nshort",) for i in range(50)], "text string")
    seen = []
    monkeypatch.setattr(licences, "ORDINARY", 10)
    monkeypatch.setattr(licences.LogisticRegression, "fit", lambda self, examples: seen.append(examples) or seen)
    monkeypatch.setattr(licences, "PipelineModel", lambda stages: stages)
    licences.fit(table)
    ordinary = seen[0].where("weight != 20").collect()
    assert sum(row.weight for row in ordinary) == pytest.approx(10)
    assert max(row.weight for row in ordinary) == pytest.approx(5)


def test_toxicity_model_is_made_within_little_memory():
    dice = random.Random(6)
    windows = np.unique(toxicity.byte_windows(["".join(dice.choices("etaoinshrdlucmf", k=dice.randint(3, 9))).encode() for _ in range(30_000)])[0])
    counts = np.arange(len(windows)) % 3 + 1
    tracemalloc.start()
    toxicity.kneser_ney_ratios(windows, counts, counts[::-1].copy())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 125 * len(windows)
