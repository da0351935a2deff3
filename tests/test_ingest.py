"""Reading CSV exports and delivered CSV files."""

import tempfile
from tallyframe.sources.raw import csv_scan

# Made-up deliveries with quoted line breaks, missing tokens, unreadable numbers and broken records.
FIRST = ('SK_ID_CURR,CNT_CHILDREN,EMPLOYER_NAME,AMT_CREDIT\n'
         '1,2.0,"The ""Old"" Forge,\nYard 4",10.5\n'
         '1,2.0,"The ""Old"" Forge,\nYard 4",10.5\n\n'
         '2.0,two, Mill ,1e3\n'
         '3,"NA",N/A,12x\n'
         '4,1\n'
         'x5,1,Mill,1\n')
SECOND = 'AMT_CREDIT,SK_ID_CURR\r\n7,6\r\n,1.5\r\n'


def test_csv_export_keeps_quotes_line_breaks_and_whole_numbers(spark):
    path = tempfile.mkdtemp(prefix="export-") + "/first.csv"
    with open(path, "w") as f:
        f.write(FIRST)
    rows = csv_scan(spark, path, {"SK_ID_CURR": "bigint", "CNT_CHILDREN": "int", "AMT_CREDIT": "double"}, multi_line=True)
    first, *_ = rows.collect()
    assert tuple(first) == (1, 2, 'The "Old" Forge,\nYard 4', 10.5)
