"""Small tables with odd rows for the corpus operators."""

from __future__ import annotations

import pytest
from made_prose import changed, prose

# Extra columns named like those that the operators use inside.
DOC_SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id long, size long, spans string, "
              "h1 string, target string, a string, class_id long, copies string, clear string, label string")


@pytest.fixture(scope="session")
def odd_texts() -> dict[int | None, str | None]:
    base, shared = prose(1, 200), prose(2, 80)
    return {
        1: base, 2: base, 3: changed(base, 25), 4: changed(changed(base, 25), 31).upper(), 5: prose(5, 150),
        6: None, 7: "", 8: " \n\t ", 9: "?!", 10: "one", 11: "one", 12: prose(12, 30_000), 13: prose(13, 60) + " " + shared,
        14: prose(14, 90) + "\n" + shared, 15: prose(15, 100, "fr"), 16: prose(16, 120, "fr"), 17: "x" * 100_000,
        18: changed(prose(5, 150), 3), 19: prose(19, 400) + " " + changed(shared, 20) + " " + prose(20, 300),
    }


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i, t, "fr" if i in (15, 16) else None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}",
             len(t or "")) for i, t in odd_texts.items()]
    rows += [rows[4], rows[4], (None, "no id here but some words", None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame([(*r, *[None] * 10) for r in rows], DOC_SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
