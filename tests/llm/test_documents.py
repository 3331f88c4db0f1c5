"""Operators over documents, held against brute force on small made-up texts."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import xxhash
from hypothesis import given, settings, strategies as st

import corpus_pipeline
from cellarlens.llm import (language, packing, piece_codec, quality_rules, simhash, site_quality, surrogates,
                            texts, toxicity)
from cellarlens.llm.tokens import WordTokenizer

SCHEMA = "doc_id long, text string, lang string, source string, score string, kept string"
LONG = "the quick brown fox jumps over it " * 20_000


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_documents(spark, rows: int | None = None):
    """Null, empty, blank, very long and repeated texts, with columns named like results."""
    texts = [None, "", " \t\n", "Word", "a b c a b c a b c\na b\na b", LONG, "Äpfel #und* Birnen|", "same text here now"]
    found = [(i, text, None if i % 2 else "en", None if i % 3 else "s", "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame((found + [found[-1]])[:rows], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_text_statistics_equal_a_plain_count(spark):
    docs = odd_documents(spark)
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
                    for r in quality_rules.quality_verdicts(docs).collect())
    expected = Counter()
    for row in docs.collect():
        text, own = row.text or "", words(row.text)
        windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        expected[row.doc_id, len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text),
                 len(lines) - len(set(lines)), len(repeated)] += 1
    assert found == expected


def test_outliers_are_rejected_and_their_like_kept(spark):
    usual = [(i, " ".join(f"w{(i * 7 + k * k) % 997}x" for k in range(60 + i % 40)), "en", "s", "", "") for i in range(200)]
    strange = [(1000 + i, " ".join(f"w{(i + k * k) % 997}$$$###" for k in range(80)), "en", "s", "", "") for i in range(20)]
    found = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(spark.createDataFrame(usual + strange, SCHEMA)).collect()}
    assert all(found[i] for i in range(200)) and not any(found[1000 + i] for i in range(20))


@pytest.mark.parametrize("page", ["w{}$$$###", "{}averyveryverylongwordwithoutanyspaceinit"])
def test_many_copies_of_a_bad_page_do_not_look_usual(spark, page):
    usual = [(i, " ".join(f"w{(i * 7 + k * k) % 997}x" for k in range(60 + i % 40)), "en", "s", "", "") for i in range(200)]
    copies = [(1000 + i, " ".join(page.format(k) for k in range(80)), "en", "s", "", "") for i in range(130)]
    found = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(spark.createDataFrame(usual + copies, SCHEMA)).collect()}
    assert all(found[i] for i in range(200)) and not any(found[1000 + i] for i in range(130))


def plain_fingerprint(text: str | None) -> int:
    own = words(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [" ".join(own[i:i + 4]) for i in range(max(1, len(own) - 3))] if own else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    base = [f"t{i * i % 83} u{i % 7}" for i in range(200)]
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 200, 4)] + [None, "", "one", LONG[:900]]
    docs = spark.createDataFrame([(i * 3 + 1, t) for i, t in enumerate(texts)], "doc_id long, text string")
    prints = {i * 3 + 1: plain_fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            near = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            group[a] = min(group[a], near)
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == group
    assert sorted(r.doc_id for r in simhash.deduplicate(docs.union(docs)).collect()) == sorted(set(group.values()))
    wide = simhash.near_duplicates(docs, segment_count=2).collect()
    assert {r.doc_id: r.component_id for r in wide} == group


def test_more_fingerprints_get_longer_segments():
    chosen = [simhash.segment_count_for(10 ** n, 4) for n in range(12)]
    assert chosen[0] == 3 and chosen[-1] < 3 and chosen == sorted(chosen, reverse=True)


@pytest.mark.parametrize("count", [1, 2, 3, 4])
def test_segments_miss_no_pair(count):
    parts = simhash.segments(count, 4)
    for changed in ([0, 1, 2, 3], [0, 21, 42, 63], [20, 21, 22, 23], [5, 6, 40, 41], [31, 32], [63]):
        difference = sum(1 << bit for bit in changed)
        assert any((difference & mask).bit_count() <= radius for mask, radius in parts)


def test_packed_pieces_are_gapless_and_whole(spark):
    path = tokenizer_file("word_bpe_49k.json")
    docs, tokenizer = odd_documents(spark), WordTokenizer(path)
    rows = packing.pack_documents(docs, path, capacity=64, with_ids=True).collect()
    places: dict[int, list] = {}
    for row in rows:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for place in places.values():
        at = 0
        for offset, length in sorted(place):
            assert offset == at
            at += length
        assert at <= 64
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for doc_id in range(7):
        ids = b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == doc_id)
        assert ids == tokenizer.whole(text[doc_id]) + (1).to_bytes(4, "little")


def test_tasks_take_texts_apart_a_few_megabytes_at_a_time(spark):
    def sizes(frames):
        for frame in frames:
            yield pd.DataFrame({"doc_id": [frame["doc_id"].iloc[0]], "rows": [len(frame)],
                                "size": [frame["text"].str.len().sum()]})

    docs = spark.range(3_000, numPartitions=1).selectExpr("if(id = 0, null, id) as doc_id", "repeat('word ', 2000) as text")
    found = texts.map_texts(docs, sizes, "doc_id long, rows int, size long").collect()
    assert sum(row["rows"] for row in found) == 3_000
    assert sum(row["size"] for row in found) == 3_000 * 10_000
    assert max(row["size"] for row in found) < 5_000_000
    assert found[0]["doc_id"] is None and len({row["doc_id"] for row in found}) == len(found)


def test_the_pipeline_ends_with_token_ids(spark):
    rows = corpus_pipeline.packed(spark, odd_documents(spark, 5), "").collect()
    tokenizer = WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    assert {r.doc_id: bytes(r.ids) for r in rows} == {
        r.doc_id: tokenizer.whole(r.text or "") + (1).to_bytes(4, "little") for r in odd_documents(spark, 5).collect()}


def test_word_tokenizer_equals_the_whole_tokenizer():
    tokenizer = WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    texts = ["It's A.B, c--d 12x", "É́ İstanbul ΣΑΣ", "x<|endoftext|>y", "a\x1cb\x85c\xa0d", "½ ² _a_ ''s", "", "中文 字"]
    assert list(tokenizer.encode(texts)) == [tokenizer.whole(text) for text in texts]


@lru_cache
def piece_library():
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    return SentencePieceProcessor(model_file=path), piece_codec.PieceCodec(path)


def test_pieces_equal_the_library_and_come_back(spark):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    library, codec = SentencePieceProcessor(model_file=path), piece_codec.PieceCodec(path)
    for text in ["", " ", "a  b   c ", "Hello world.\n\tÉtude 中文 😀", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 9, "▁ x"]:
        ids = memoryview(codec.encode(text)).cast("I").tolist()
        assert ids == library.encode(text)
    docs = odd_documents(spark)
    back = piece_codec.decode(piece_codec.encode(docs, path), path).collect()
    assert Counter((r.doc_id, r.text) for r in back) == Counter((r.doc_id, r.text) for r in docs.collect())


@settings(deadline=None)
@given(st.text(st.sampled_from("aeionrst  .,'-_▁\t\n1é世界\U0001f600ÿŹ"), max_size=60) | st.text(max_size=30))
def test_any_text_has_the_library_ids(text):
    library, codec = piece_library()
    assert memoryview(codec.encode(text)).cast("I").tolist() == library.encode(text)


def test_ids_are_given_out_while_the_text_goes_on():
    library, codec = piece_library()
    text = "the paths of ordinary words converge at every space " * 40
    read, seen = [], []

    class Watched(str):
        def __getitem__(self, part):
            read.append(part.stop)
            return str.__getitem__(self, part)

    for token in codec.search(Watched("▁" + text.replace(" ", "▁"))):
        seen.append((token, read[-1]))
    assert [token for token, _ in seen] == library.encode(text)
    given_out = 0
    for token, at in seen:
        given_out += len(library.id_to_piece(token))
        assert at - given_out < 2 * codec.block


def test_surrogates_keep_kind_form_and_reference(spark):
    # Made-up people, numbers and secrets
    docs = spark.createDataFrame([
        (1, "Mr John Smith, j.smith@corp.org, +1 (975) 555-1704, card 4026 4389 1905 2864, 10.1.2.3", 9),
        (2, "Mrs Ann Smith or 975-555-1704; token = \"24be64439e3e49\"; J.Smith@corp.org; г-н Петров", 9),
        (3, None, 9), (4, "No personal data, only 12 words.", 9), (4, "No personal data, only 12 words.", 9)],
        "doc_id long, text string, n_entities int")
    rows = surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()
    first, second = rows[0].text, rows[1].text
    for original in ("John", "Smith", "smith", "555-1704", "4389", "10.1.2.3", "24be64439e3e49", "Петров"):
        assert original not in first + second
    name = re.match(r"Mr \w+ (\w+), (\S+@example\.org), \+1 \(\d{3}\) (\d{3}-\d{4}), card 4\d{3} \d{4} \d{4} \d{4}, ", first)
    assert re.match(rf"Mrs \w+ {name[1]} or \d{{3}}-{name[3]}; token = \"[0-9a-f]{{14}}\"; {name[2]}; г-н [А-Я][а-я]+$", second)
    digits = [int(d) for d in re.search(r"card ([\d ]+),", first)[1].replace(" ", "")][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert [(r.text, r.n_entities) for r in rows[2:]] == [(None, 0)] + 2 * [("No personal data, only 12 words.", 0)]


def replaced(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]


def test_all_words_of_a_name_are_replaced_wherever_they_stand(spark):
    # Made-up people
    texts = ["Herr Müller kam. Später ging Müller, in Müllers Haus.", "Mr John Paul Smith met Smith and Dr. J. Smith, not Mr SMITH's dog",
             "Mr O'Brien and O'Brien", "Frau von der Leyen, Herr Dr. Kohl", "Later Müller and Smith stay"]
    found = replaced(spark, texts)
    name = re.fullmatch(r"Herr (\w+) kam\. Später ging (\w+), in (\w+)s Haus\.", found[0])
    assert name[1] == name[2] == name[3] != "Müller"
    name = re.fullmatch(r"Mr (\w+) (\w+) (\w+) met (\w+) and Dr\. [A-Z]\. (\w+), not Mr ([A-Z]+)'s dog", found[1])
    assert name[3] == name[4] == name[5] == name[6].capitalize() and not {"John", "Paul", "Smith"} & set(name.groups())
    assert re.fullmatch(r"Mr (\w+) and \1", found[2])
    assert re.fullmatch(r"Frau von der (?!Leyen)\w+, Herr Dr\. (?!Kohl)\w+", found[3])
    assert found[4] == texts[4]


def test_whole_secrets_are_replaced(spark):
    # Made-up secrets
    texts = ["password: P@ssw0rd!2024 is", "token=hunter22!x#9", 'secret: "two words, \\" quote" end', "api_key='k3y$$5678' end",
             "password: ******** end", '{"password": "abc", "user": "someone"}']
    found = replaced(spark, texts)
    assert re.fullmatch(r"password: [A-Z]@[a-z]{3}\d[a-z]{2}!\d{4} is", found[0]) and "P@ssw0rd" not in found[0]
    assert re.fullmatch(r"token=[a-z]{6}\d\d![a-z]#\d", found[1]) and "hunter" not in found[1]
    assert found[2].endswith('" end') and not re.search("two|words|quote", found[2])
    assert re.fullmatch(r"api_key='[a-z]\d[a-z]\$\$\d{4}' end", found[3]) and "5678" not in found[3]
    assert found[4:] == texts[4:]


def test_national_phone_numbers_are_replaced(spark):
    # Made-up numbers
    numbers = ["01 23 45 67 89", "01.23.45.67.89", "0123456789", "+33 1 23 45 67 89", "+33 (0)1 23 45 67 89", "0171 1234567",
               "030/1234567", "(030) 123 45 67", "0049 30 1234567", "07700 900123", "020 7946 0958", "912 34 56 78",
               "91 234 56 78", "612 345 678", "(975) 555-1704"]
    found = replaced(spark, [f"Tel. {n}, ask" for n in numbers])
    for number, text in zip(numbers, found, strict=True):
        assert re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"Tel. {number}, ask")
        assert number not in text
    digits = [re.sub(r"\D", "", text)[-9:] for text in found]
    assert len(set(digits[:5])) == 1
    others = ["On 01.02.2003 12:30 and 2003-02-01, 1 234 567 people", "0.12345678 of 1 000 000"]
    assert replaced(spark, others) == others


def test_colliding_entities_get_surrogates_of_their_own(spark):
    names = spark.createDataFrame([("given_male", f"name{i}") for i in range(60)], "kind string, canonical string")
    found = surrogates.assign_surrogates(names, "key").collect()
    assert len(found) == len({r.surrogate for r in found}) == 60


def test_a_person_keeps_one_name_under_any_title(spark):
    # Made-up people
    found = replaced(spark, ["Mr John Smith called. Dr John Smith answered, John too.", "Prof John Smith", "Dr Ann Lee and Mrs Ann Lee"])
    name = re.fullmatch(r"Mr (\w+) (\w+) called\. Dr \1 \2 answered, \1 too\.", found[0])
    assert found[1] == f"Prof {name[1]} {name[2]}"
    assert any(name[1].startswith(male) for male in surrogates._GIVEN["latin"]["male"].split())
    ann = re.fullmatch(r"Dr (\w+) (\w+) and Mrs \1 \2", found[2])
    assert any(ann[1].startswith(female) for female in surrogates._GIVEN["latin"]["female"].split())


def test_names_differ_under_all_titles(spark):
    kinds = ["given_male", "given_female", "given_open", "surname"]
    names = spark.createDataFrame([(kinds[i % 4], f"name{i}") for i in range(120)], "kind string, canonical string")
    found = surrogates.assign_surrogates(names, "key").collect()
    assert len(found) == len({r.surrogate for r in found}) == 120


def test_addresses_go_on_where_the_reserved_ones_end(spark):
    address = spark.createDataFrame([("ip", "10.1.2.3")], "kind string, canonical string")
    first, later = (surrogates._candidates(address, "key", attempt).first().surrogate for attempt in (0, 9))
    assert int(first.split(".")[0]) >= 240 > int(later.split(".")[0]) > 0


def test_any_column_name_is_kept(spark):
    # A made-up address
    columns = ["text", "_row", "_items", "_n", "at", "kind", "found", "row", "a.b"]
    docs = spark.createDataFrame([("ask x@corp.org", *range(8)), ("nothing", *range(8))], columns)
    rows = surrogates.replace_personal_data(docs, "key").collect()
    assert [tuple(row)[1:-1] for row in rows] == [tuple(range(8))] * 2
    assert sorted(row.n_entities for row in rows) == [0, 1]


def labelled(spark):
    rows = [(i, f"the {'moron' if i % 4 == 0 else 'person'} number w{i % 13} walks over w{i % 7}", i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, int(toxic), int(not toxic)) for i, _, toxic in rows], "doc_id long, toxic int, quality int")


def test_toxicity_learns_words_and_scores_odd_rows(spark):
    docs, labels = labelled(spark)
    model = toxicity.train(docs.where("doc_id < 300"), labels)
    found = {r.doc_id: r.score for r in toxicity.score(docs.where("doc_id >= 300"), model).collect()}
    assert all((score >= 0.7) == (i % 4 == 0) for i, score in found.items())
    odd = toxicity.score(odd_documents(spark), model).collect()
    assert len(odd) == 9 and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score(docs, toxicity.train(docs, labels.limit(0))).count() == 400


def test_languages_and_texts_without_letters(spark):
    texts = {"en": "the weather and the harbour with this thing", "de": "das Wetter und der Hafen mit diesem Ding",
             "ru": "погода и гавань с этой вещью"}
    rows = [(i * 3 + k, f"{text} {i}", lang) for i in range(20) for k, (lang, text) in enumerate(texts.items())]
    filters = language.train(spark.createDataFrame(rows + [(999, "x", None)], "doc_id long, text string, lang string"))
    asked = [(1, "the harbour", ""), (2, "der Hafen", ""), (3, "гавань", ""), (4, "12 ½ !", ""), (5, None, ""), (6, "", "")]
    found = language.identify(spark.createDataFrame(asked, "doc_id long, text string, score string"), filters).collect()
    assert [r.lang_pred for r in sorted(found)] == ["en", "de", "ru", "und", "und", "und"]
    nothing = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language.identify(odd_documents(spark), nothing).collect()} == {"und"}


def test_site_scores_equal_a_plain_calculation(spark):
    docs, labels = labelled(spark)
    sited = docs.selectExpr("doc_id", "text", "'good.org' as host", "concat('/', doc_id % 3) as path")
    bad = spark.createDataFrame([(1000 + i, "$$$ " * 3, "bad.org", "/a") for i in range(60)]
                                + [(2000, "$$$ " * 3, "new.org", "/a"), (None, None, None, None)], "doc_id long, text string, host string, path string")
    known = labels.union(bad.where("doc_id < 1030").selectExpr("doc_id", "0", "0"))
    found = site_quality.site_quality(sited.union(bad), known, also=("host", "path")).collect()
    assert len(found) == 462

    def logit(p: float) -> float:
        p = min(max(p, 1e-6), 1 - 1e-6)
        return math.log(p / (1 - p))

    def sums(*columns: str) -> dict[tuple, tuple[int, float]]:
        groups: dict[tuple, list[float]] = {}
        for row in found:
            groups.setdefault(tuple(row[c] for c in columns), []).append(row.text_score)
        return {group: (len(scores), sum(scores)) for group, scores in groups.items()}

    def strength(groups: list[tuple[int, float, float]]) -> float:
        chance = sum(n * p * (1 - p) for n, _, p in groups)
        spread = sum(n * (good / n - p) ** 2 - p * (1 - p) for n, good, p in groups)
        return min(max(chance / spread - 1, 1), 1e6) if spread > 0 else 1e6

    mean = sum(r.text_score for r in found) / len(found)
    sites, sections = sums("host"), sums("host", "path")
    weight = strength([(n, good, mean) for n, good in sites.values()])
    prior = {site: (good + weight * mean) / (n + weight) for site, (n, good) in sites.items()}
    inner = strength([(n, good, prior[group[:1]]) for group, (n, good) in sections.items()])
    for row in found:
        n, good = sections[row.host, row.path]
        site_score = (good - row.text_score + inner * prior[(row.host,)]) / (n - 1 + inner)
        assert row.site_score == pytest.approx(site_score)
        assert logit(row.score) == pytest.approx(logit(row.text_score) + logit(site_score) - logit(mean), abs=0.01) \
            or not 1e-5 < row.score < 1 - 1e-5
    record = {row.host: row.site_score for row in found}
    assert record["bad.org"] < record["new.org"] < record["good.org"]


def test_pages_give_host_folder_and_visible_text(spark):
    rows = [(1, "https://www.A.org/en/x?q=/1/", "<head><title>t</title></head><p>One <b>t</b>wo&amp;</p><script>x('</p>')</script>3 < 4"),
            (2, "http://u@b.org:80/x.html", "a<style>p{}"), (3, None, None), (4, "no address", "")]
    found = site_quality.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [(r.host, r.path, r.text and r.text.split()) for r in found] == [
        ("a.org", "/en", ["One", "two&", "3", "<", "4"]), ("b.org", "", ["a"]), ("", "", None), ("", "", "")]


def test_sampling_does_not_move_toxicity_scores(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "'one text' as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 10 = 0 as int) as toxic")
    for per_label in (2000, 100):  # the second takes half of the toxic texts and an eighteenth of the others
        score = toxicity.score(docs, toxicity.train(docs, labels, per_label=per_label)).first().score
        assert score == pytest.approx(0.1, abs=0.03)


def test_robust_centres_equal_those_of_all_halves(spark):
    rng, half = np.random.default_rng(7), 12
    names, rows, expected = list(quality_rules._FLOORS), [], {}
    floors = np.diag([floor ** 2 for floor in quality_rules._FLOORS.values()])
    for group in range(3):
        points = np.concatenate([rng.normal(0, 1, (13, 4)) @ rng.normal(0, 1, (4, 4)), rng.normal(40, 1, (4, 4))])
        halves = np.array(list(combinations(range(17), half)))
        inner = points[halves] - points[halves].mean(axis=1, keepdims=True)
        best = halves[np.linalg.det(inner.transpose(0, 2, 1) @ inner / half + floors).argmin()]
        expected[str(group)] = points[best].mean(axis=0), points.std(axis=0)
        rows += [(str(group), *point) for point in points.tolist()]
    table = spark.createDataFrame(rows, ["group", *names])
    found = quality_rules.robust_centres(table, ["group"], half / 17, 3).collect()
    assert len(found) == 3
    for row in found:
        centre, spread = expected[row.group]
        assert (np.abs([row[f"m_{i}"] for i in range(4)] - centre) < spread / 10).all()


def test_documents_of_a_rare_language_are_compared_with_all(spark):
    usual = [(i, " ".join(f"w{(i * 7 + k * k) % 997}x" for k in range(60 + i % 40)), "en", "s", "", "") for i in range(200)]
    rare = [(1000 + i, " ".join(f"w{(i + k * k) % 997}{'$$$###' * (i % 2)}" for k in range(80)), "xx", "s", "", "") for i in range(39)]
    found = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(spark.createDataFrame(usual + rare, SCHEMA)).collect()}
    assert all(kept == (i < 1000 or i % 2 == 0) for i, kept in found.items()) and len(found) == 239


def test_empty_tables_give_empty_results(spark):
    empty, labels = odd_documents(spark, 0), labelled(spark)[1]
    assert quality_rules.quality_verdicts(empty).count() == 0
    assert simhash.deduplicate(empty).count() == 0
    assert packing.pack_documents(empty, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert surrogates.replace_personal_data(empty, "key").count() == 0
    assert site_quality.site_quality(empty, labels, site_col="source", section_col="lang").count() == 0
