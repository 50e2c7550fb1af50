"""Languages of held-out texts are told apart, whatever else a table holds."""

import random
from collections import Counter

import numpy as np

from reelclean.llm import language_id as lang


def test_sequences_of_long_texts_equal_plain_counts(monkeypatch):
    monkeypatch.setattr(lang, "BLOCK_CHARACTERS", 7)
    text = "Äpfel und Birnen, 語語 und Äpfel"
    lower = text.lower()
    pieces = Counter(lower[at : at + n] for n in (1, 2, 3) for at in range(len(lower) - n + 1))
    found, counts = lang.sequences(text)
    assert counts.sum() == sum(pieces.values())
    own = Counter()
    for piece, n in pieces.items():
        code = 0
        for letter in piece:
            code = (code + ord(letter) + 1) * 2654435761 % 2**32
        own[code >> 16] += n
    assert dict(zip(found.tolist(), counts.tolist())) == own
    assert lang.sequences("")[0].size == 0


def test_temperature_lowers_certainty_of_wrong_answers():
    margins = np.array([[8.0, 0.0]] * 10)
    assert lang.best_temperature(margins, np.array([0] * 7 + [1] * 3)) > 5
    assert lang.best_temperature(margins, np.zeros(10, int)) < 1


def test_made_up_languages(spark):
    draw = random.Random(1)
    sounds = {"aa": ["ka", "lo", "mi", "tu", "ka"], "bb": ["sch", "ent", "un", "ge", "lo"], "": ["что", "это", "мир"]}
    rows = []
    for at in range(300):
        name = draw.choice(list(sounds))
        words = ["".join(draw.choices(sounds[name], k=3)) for _ in range(draw.choice([4, 40]))]
        rows.append((at, " ".join(words), name, 1.0))
    odd = [(1000, None, "aa", 1.0), (1001, "", "aa", 1.0), (1002, "12 -- !", None, 1.0), (None, rows[0][1], None, 1.0), rows[5]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    got = lang.identify_languages(docs.repartition(3), training_rows=120).toPandas()
    assert len(got) == len(rows) + len(odd) and got.score.between(0, 1).all()
    known = {row[0]: row[2] for row in rows}
    tested = got[got.held_out & got.doc_id.isin(known.keys())]
    assert len(tested) > 30 and (tested.lang_pred == tested.doc_id.map(known)).mean() > 0.97
    assert got[got.doc_id.isin([1000, 1001, 1002])].lang_pred.tolist() == ["und"] * 3
    assert lang.identify_languages(docs.limit(0)).count() == 0
    unlearnt = lang.identify_languages(docs.where("lang IS NULL"))
    assert {row["lang_pred"] for row in unlearnt.collect()} == {"und"}


def test_documents_of_the_held_out_part(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    got = lang.document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(docs, "doc_id")
    assert got.where("lang != lang_pred").count() <= 0.01 * got.count()
