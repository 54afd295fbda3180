"""A small warehouse of edge-case rows. All data, including the malformed text, is synthetic."""

from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

ARFF_FILES = {
    1: "% note\n@relation r\n\n@attribute loc numeric\n@ATTRIBUTE\t'effort'\tREAL \r\n"
    "@attribute class {false,true}\n@data\n10, 3, false\n% among the rows\n25.5,?,'TRUE'\n"
    "1e3,.5,1\n1e3,.5,1\n12k,NaN,0\n1,2\n1,2,3,true\n{0 1, 1 2, 2 true}\n4,5,maybe\n"
    "\N{IDEOGRAPHIC SPACE}7\N{NO-BREAK SPACE},' 8',\"false\"\n@DATA\n@end,1,true\n''\n,,\n"
    '#x,a"b,c\rd',
    2: "1,2,true\n@data\n5,true\n@attribute loc\n@attribute\n6,false",
    3: "@relation nothing\n@data\n1,true",
    4: "@attribute 'a,b c' string\n@attribute loc integer x\n@attribute loc real\n@attribute loc y",
    5: "@attribute defects real\n@attribute loc real\n@attribute loc real\n@attribute bug x\n"
    "@data\n1,2,3,true\n1,x,3,false",
    6: "@attribute only {0,1}\n@data\n1\n''",
    -7: "@attribute a real\n@attribute b real\n@data\n1,0",
}

CSV_FILES = {
    11: ' \nloc, "effort" ,name,flag,void,mixed,defects\r\n1,2.5,"a,""b""",true,,1,TRUE\n\n'
    ' 2 ,NA," x ",False,NA,true,0\n3,1e2,y,true,null,2,maybe\n4,5\n5,6,"open,true,,1,true\n'
    '6,7,a"b,true,,1,true\n"7","",z,true,None,3,"false"\n1,2,3,4,5,6,7,8',
    12: "loc,defects,loc,defects\n1,true,?,5\nloc,defects,loc,defects\n+2,1,4,6\n+2,1,4,6",
    13: "loc,Defects\n1,true",
    14: "effort,defects",
    15: " \n\t",
    16: "name,defects\nx,false",
}

_START_TIME = datetime(2025, 1, 5, 23, 30, 0, 123456, tzinfo=UTC)
_EDGE_CASE_NAMES = [
    "",
    " padded ",
    'a,"b"',
    "back\\slash\\",
    "two\nlines\r\nand\rmore",
    "\N{SNOWMAN}",
    None,
]
