import hashlib
import re

from orderlake.llm.secret_scan import scan_secrets

# All credentials here are made up for the test.
KEY = "AKIA" + "Q7" * 10


def plain_spans(text):
    text = text or ""
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
                        r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [("assign", m) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{k}:{m.start()}:{m.end()}" for k, m in sorted(found, key=lambda f: (f[1].start(), ("assign", "access", "hex").index(f[0])))]


def test_strong_spans_equal_plain_patterns(spark, documents):
    odd = [(1, f"é PassWord = 'abc' token: abcdef {KEY} secret=token: abcdefgh"), (2, "ſecret=abcdefgh toKen=abcdefgh"),
           (3, "0123456789abcdef01234567 0123456789abcdef0123456"), (4, "AKIAAKIA" + "A" * 11)]
    docs = documents.select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    for row in scan_secrets(docs).collect():
        spans, got = plain_spans(row["text"]), row["secrets"]
        assert got["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [got["n_assign"], got["n_access"], got["n_hex"]] == [
            sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex")]
        assert set(spans) <= set(got["spans"].split(",")) | {""}
    assert scan_secrets(documents.where("false")).count() == 0


def test_weak_candidates_need_their_counterparts(spark):
    key, user, url = "x7Yq9ZkLmN3pRsT5uVwX8a", "username: marta", "https://db.example.org/v1"
    texts = {"key": key, "user": user, "url": url, "apart": f"{user}\n\n{key}", "pair": f"{user}\nthe key {key}",
             "all": f"{url}\n{user} {key}", "strong": f"{url} {KEY} {key}", "no secret": f"{url} {user}"}
    rows = spark.createDataFrame(list(texts.items()), "name string, text string")
    got = {r["name"]: sorted(s.split(":")[0] for s in r["secrets"]["spans"].split(",") if s)
           for r in scan_secrets(rows).collect()}
    assert got == {"key": [], "user": [], "url": [], "apart": [], "no secret": [], "pair": ["identifier", "key"],
                   "all": ["endpoint", "identifier", "key"], "strong": ["access", "endpoint", "key"]}


def test_an_address_with_a_secret_in_it_is_an_endpoint(spark):
    url = "https://api.example.org/?token=abcdef12"
    rows = spark.createDataFrame([(f"{url} {KEY}",), (url,)], "text string")
    first, alone = (r["secrets"]["spans"] for r in scan_secrets(rows).collect())
    assert first == f"endpoint:0:39,assign:25:39,access:40:{40 + len(KEY)}"
    assert alone == "assign:25:39"
