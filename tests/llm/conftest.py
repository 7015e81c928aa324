"""A folder of small tables with ordinary and odd rows.  All texts are random words, made up for the tests."""

import random

import pytest

DOC = "doc_id long, text string, lang string, source string, n_chars long, score double, label int, id string, key int"
SCHEMAS = {"documents": DOC, "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string",
           "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>, score int"}


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéilmnorst", k=rng.randint(2, 8))) for _ in range(words))


def documents() -> list[tuple]:
    texts = {i: prose(i, 150 + i) for i in range(20)}
    texts |= {20: texts[3], 21: texts[4].replace("d", "D"), 22: prose(90, 80) + " " + " ".join(texts[5].split()[20:90]),
              23: prose(91, 30000) + " " + prose(1000, 40) + " " + prose(92, 30000), 24: None, 25: "", 26: " \n\t ",
              27: "word", 28: "same line here\n" * 300, 29: "same line here\n" * 200, 30: "x" * 100000,
              31: "All rights reserved. CC-BY; the GNU General Public License", 32: "café\x00 \u2028 🙂 ok"}
    rows = [(i, t, "en", "s", 0 if t is None else len(t), 0.5, 1, "x", i) for i, t in texts.items()]
    return [*rows, rows[7], rows[7], (7, "another text", None, None, None, None, None, None, None),
            (None, texts[3], None, None, None, None, None, None, None), (None, None) + (None,) * 7]


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Two folders of tables: ``odd`` and ``empty``."""
    rng = random.Random(1)
    vectors = [(i, [rng.choice([-1.0, -0.5, 0.25, 1.0]) for _ in range(6)], 0) for i in range(120)]
    rows = {
        "documents": documents(),
        "labels": [(i, i % 2, i % 3 // 2) for i in range(20)] + [(None, 1, 1), (3, None, None)],
        "benchmark": [(0, prose(1000, 40)), (1, prose(1001, 40)), (2, None), (3, "too short"), (None, "")],
        "pages": [(0, "http://WWW.Example.com/en/a?q", None), (1, "https://a.example.com/en/", ""), (2, None, None),
                  (3, "no address", None), (4, "x://shop.net/es/1#f", None), (5, "http://other.org", None), (5, "http://other.org", None),
                  (None, "http://notexample.com/en/", None)],
        "embeddings": [*vectors, (120, None, 1), (121, [None] * 6, 1), (122, [float("nan")] * 6, 1), (123, [float("inf")] * 6, 1),
                       (None, [1.0] * 6, 1), vectors[9]],
    }
    top = tmp_path_factory.mktemp("tables")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).repartition(3).write.parquet(f"{top}/odd/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{top}/empty/{name}.parquet")
    return {"odd": f"{top}/odd", "empty": f"{top}/empty"}


@pytest.fixture()
def docs(spark, folders):
    return spark.read.parquet(f"{folders['odd']}/documents.parquet")
