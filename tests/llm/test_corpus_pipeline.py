"""The whole pipeline over small tables: what each stage drops is gone, the rest is packed."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_drop_what_they_should(spark):
    rng = random.Random(9)
    prose = lambda n: " ".join(rng.choice("tide rose over quiet harbour wall and the wind turned north".split()) + str(rng.randrange(99))
                               for _ in range(n))
    copied, item, passage = prose(80), prose(30), prose(60)
    texts = {i: prose(60) for i in range(1, 41)} | {50: copied, 51: copied, 60: f"{prose(20)} {item} {prose(20)}",
                                                    70: f"{prose(30)} {passage}", 71: f"{passage} {prose(90)}"}
    texts |= {i: "!! ".join(prose(50).upper().split()) for i in range(100, 140)}
    rows = [(i, t, "en", "src", len(t)) for i, t in texts.items()] + [(200, None, None, None, None)]
    folder = tempfile.mkdtemp(prefix="tideline-tables-")
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    save("documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    save("labels", [(i, int(i < 100), 0) for i in texts], "doc_id long, quality int, toxic int")
    save("benchmark", [(1, item)], "item_id long, text string")

    packed = corpus_pipeline.run(spark, folder).collect()
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: reader.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()) for r in packed}
    assert {i for i in found if i < 100} == {*range(1, 41), 50, 70, 71} and not any(100 <= i < 140 for i in found)
    assert found[1] == texts[1] and passage not in found[70] + found[71]
