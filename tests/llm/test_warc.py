"""The same pages give the same archives. All pages are made up."""

from pyspark.sql import functions as F

from txrisk.llm import warc


def test_archives_depend_on_the_pages_alone(spark, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 20_000)
    url = F.when(F.col("id") % 7 > 0, F.concat(F.lit("http://a.example/"), F.col("id") % 50))
    page_id = F.when(F.col("id") % 11 > 0, F.col("id"))
    pages = spark.range(600).select(page_id.alias("page_id"), url.alias("url"), F.repeat(F.md5((F.col("id") % 400).cast("string")), 40).alias("html"))
    manifests = []
    for n_tasks in (2, 7):
        folder = warc.write_archives(pages.repartition(n_tasks), "page_id", "url", "html", roll_bytes=5_000)
        manifests.append(sorted(map(tuple, spark.read.parquet(f"{folder}/manifest").collect())))
    assert manifests[0] == manifests[1] and len({m[0].split("-")[1] for m in manifests[0]}) > 5
    found = warc.read_archives(spark, folder)
    assert found.count() == 600
    want = pages.select("page_id", F.sha1(F.col("html").cast("binary")).alias("payload_digest"))
    assert found.select("page_id", "payload_digest").exceptAll(want).count() == 0
    assert found.where("record_type = 'response' and sha1(payload) <> payload_digest").count() == 0
