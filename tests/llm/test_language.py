import random

import pytest

from meldkamer.llm.language import identify_languages, page_languages

# Made-up words in the letters of two invented dialects that stand in for languages.
SYLLABLES = {"en": ["tha", "ing", "wer", "ou", "shi", "ght"], "fr": ["eau", "é", "oix", "que", "ç", "lle"]}


def speech(language, seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words))


SCHEMA = "doc_id long, text string, lang string, source string, chance string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    rows = []
    for i in range(300):
        spoken = "en" if i % 3 else "fr"
        declared = spoken if rng.random() < 0.9 else rng.choice(["en", "fr", None, "xx", ""])
        rows.append((i, speech(spoken, i, 120), declared, "a.example" if i % 3 else "b.example", "x"))
    return rows


def test_text_outweighs_a_wrong_declaration(spark, rows):
    odd = [(900, None, "en", "a.example", "x"), (901, " 12 !\n", "en", "a.example", "x"), (None, speech("fr", 1, 30), None, None, "x"),
           (902, "".join(map(chr, random.Random(1).sample(range(0x4E00, 0x9000), 400))), "en", "a.example", "x"), (903, speech("fr", 2, 90_000), "en", "a.example", "x")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows + odd, SCHEMA), languages=("en", "fr")).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].accepted and got[i].language == ("en" if i % 3 else "fr") for i, *_ in rows)
    assert [(got[i].language, got[i].accepted) for i in (900, 901, 902)] == [(None, False)] * 3
    assert got[None].language == got[903].language == "fr"


def test_site_and_declaration_decide_for_a_short_text(spark, rows):
    # "ka" occurs in neither dialect; only its surroundings tell.
    short = [(900, "ka", None, "b.example", "x"), (901, "ka", None, "a.example", "x"), (902, "ka", "fr", "new.example", "x")]
    got = identify_languages(spark.createDataFrame(rows + short, SCHEMA), languages=("en", "fr"))
    assert {r.doc_id: r.language for r in got.where("doc_id >= 900").collect()} == {900: "fr", 901: "en", 902: "fr"}


def test_tells_apart_what_the_corpus_declares(spark, rows):
    other = {"en": "nl-BE", "fr": "PT"}
    renamed = [(i, text, other.get(lang, lang), site, x) for i, text, lang, site, x in rows]
    got = identify_languages(spark.createDataFrame(renamed, SCHEMA)).collect()
    assert {(r.doc_id, r.language) for r in got} == {(i, "nl" if i % 3 else "pt") for i, *_ in rows}
    silent = [(i, text, None, site, x) for i, text, _, site, x in rows]
    assert not any(r.accepted for r in identify_languages(spark.createDataFrame(silent, SCHEMA)).collect())


def test_pages_and_empty_tables(spark):
    html = "<html data-x=1 lang='{}'><style>p{{}}</style><p>{}</p></html>"
    pages = [(i, f"https://www.s{i % 4}.example/x", html.format(lang, speech(lang, i, 30))) for i, lang in enumerate(["en", "fr"] * 30)]
    got = page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.language for r in got.collect()} == {i: "fr" if i % 2 else "en" for i in range(60)}
    assert identify_languages(spark.createDataFrame([], SCHEMA)).count() == 0
