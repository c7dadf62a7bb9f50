"""Cleaning and parsing of raw export lines, on hand-made dirty lines."""

import pytest

from txweave.plans import load

# Made-up export lines covering the dirty cases an export can hold.
WALLET_LINES = [
    ("w/a.tsv", 1, "id\taddress"),
    ("w/a.tsv", 2, "0\t0xAbC"),
    ("w/a.tsv", 3, ""),
    ("w/a.tsv", 4, "   "),
    ("w/a.tsv", 5, "5\t"),
    ("w/a.tsv", 6, "  007 \t0xDeF \r"),
    ("w/a.tsv", 7, "+9\t0x1\textra"),
    ("w/a.tsv", 8, "99999999999999999999\t0x2"),
    ("w/a.tsv", 9, "1.5\t0x3"),
    ("w/a.tsv", 10, "0xAbC\t12"),
    ("w/a.tsv", 11, "12"),
    ("w/b.tsv", 1, "-3\t　"),
    ("w/b.tsv", 2, " 4 \t0x4"),
]

TRANSFER_LINES = [
    ("t/a.tsv", 1, "src\tdst\tvalue\tfee\thash"),
    ("t/a.tsv", 2, "1\t2\t0.5\t2.0E-01\t0xh1\tETH"),
    ("t/a.tsv", 3, "1\t2\t1.5e-05\t0.001\t0xh2"),
    ("t/a.tsv", 4, "1\t2\t0.5\t0.1"),
    ("t/a.tsv", 5, "1\t2\t0.5\tn/a\t0xh3"),
    ("t/a.tsv", 6, "1\t0xabc\t0.5\t0.1\t0xh4"),
    ("t/a.tsv", 7, "1\t2\t0.5\t0.1\t0xh5\t"),
    ("t/a.tsv", 8, "1\t2\t0.5\t0.1\t0xh6\tETH\tfree text"),
    ("t/a.tsv", 9, ""),
    ("t/a.tsv", 10, " 3 \t 4\t 1 \t0.2 \t0xh7\t0xtoken"),
    ("t/a.tsv", 11, "1\t2\t1e999\t0.1\t0xh8"),
    ("t/a.tsv", 12, "1\t2\tNaN\t0.1\t0xh9"),
]


def test_text_exports_keep_line_numbers_however_they_are_split(spark, tmp_out):
    # Made-up exports with blank and malformed lines and all three kinds of line ends.
    good = "".join(f"{i} {i + 1}  1.5 0.25 0x{i}\n" if i % 7 else "\n" for i in range(1, 401))
    with open(f"{tmp_out}/transfers.tsv", "w", newline="") as f:
        f.write("1 2 3.0 0.1 0xa\r\nnot a transfer\r" + good)
    with open(f"{tmp_out}/wallets.tsv", "w") as f:
        f.write("1 w1\n1 a1\nbroken\n3 w3\n")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    try:
        for size in (split, "700b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            paths = f"{tmp_out}/wallets.tsv", f"{tmp_out}/transfers.tsv", f"{tmp_out}/rejects-{size}"
            found.append(sorted(load.load_text_exports(spark, *paths).drop("file").collect()))
            rejects = spark.read.parquet(paths[2])
            assert rejects.filter("line_no = 3 and reason = 'missing_field' and file like '%wallets.tsv'").count() == 1
            assert rejects.filter("file like '%transfers.tsv'").count() == 1 + 57
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert found[0] == found[1]
    assert tuple(found[0][0]) == (1, 1, 2, "a1", None, 3.0, 0.1, "0xa", None)
    assert [r["line_no"] for r in found[0][1:]] == [i + 2 for i in range(1, 401) if i % 7]
    with pytest.raises(ValueError, match="transfers.tsv:2 "):
        load.load_text_exports(spark, *paths[:2], f"{tmp_out}/unwritten", strict=True)
