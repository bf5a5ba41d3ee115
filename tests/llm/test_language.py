import os
from pydoc_data.topics import topics

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tessera.llm.language import fit, identify, typical


def test_texts_as_long_as_books_keep_their_language(spark, data_dir):
    docs = pq.read_table(os.path.join(data_dir, "sf0.01", "documents.parquet"), columns=["text", "lang"]).to_pylist()
    docs = [d for d in docs if d["text"] and d["lang"]]
    model = fit(typical(pa.array([d["text"] for d in docs])).astype(np.float32), [d["lang"] for d in docs])
    german = " ".join(d["text"] for d in docs if d["lang"] == "de")
    # the codes are made up for the test; they hold nearly every short string
    codes = " ".join(np.random.default_rng(0).integers(97, 123, (20_000, 7), np.uint8).view("S7").ravel().astype(str))
    german = (german * (1 + 1_000_000 // len(german))) + " " + codes
    rows = spark.createDataFrame([(0, "\n".join(topics.values())), (1, german)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify(rows, model).collect()} == {0: "en", 1: "de"}
