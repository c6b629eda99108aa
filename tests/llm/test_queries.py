"""The corpus jobs' digests against plain versions."""

import hashlib

from tests.llm.test_pii import KINDS, plain_spans
from tidemark.llm.queries import personal_data


def test_personal_data_counts_and_digest(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in personal_data(spark, folder).collect():
        spans = sorted(plain_spans(texts[r.doc_id]))
        listed = [f"{KINDS[k]}:{a}:{b}" for k, a, b in spans]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in range(4)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))
