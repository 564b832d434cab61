import hashlib
import os

from refaudit.llm import personal_data, queries


def test_personal_data_digest_and_counts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = queries.personal_data_spans(spark, folder).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = personal_data.base_spans(texts[row.doc_id])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in personal_data.BASE_KINDS]
        assert row.spans.startswith(listed)
