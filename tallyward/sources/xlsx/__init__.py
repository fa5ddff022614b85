"""The little that tasks need to know of the .xlsx format: plain cell values, in and out.

In both directions a cell is a text and a kind. Numbers are decimal text, dates and times ISO text.
"""

TEXT, NUMBER, BOOLEAN, DATE, TIME = range(5)
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
