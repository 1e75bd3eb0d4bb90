"""Name and label rules of the employee report, as Spark column expressions.

Characters are Unicode code points and only U+0020 counts as a space. Padding is not
cleaned on purpose: the rules are defined on the stored value, so callers that want clean
labels trim first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_length(s: ColumnOrName) -> Column:
    """Length ignoring trailing spaces only."""
    return F.length(F.rtrim(_col(s)))


def half_case(name: ColumnOrName) -> Column:
    """First half of the name in lower case, the rest in upper case.

    With ``n`` the length without trailing spaces and ``h = n div 2``: the lower-cased first
    ``h`` characters, then the upper-cased last ``n - h`` characters of the stored value.
    Trailing spaces therefore shift the upper part right ('Tovak  ' gives 'toK  ').
    An odd middle character goes to the upper half. NULL for NULL.
    """
    s = _col(name)
    n = trimmed_length(s)
    h = F.floor(n / 2).cast("int")
    return F.concat(F.lower(F.left(s, h)), F.upper(F.right(s, n - h)))


def first_word_prefix(name: ColumnOrName) -> Column:
    """The name up to and including its first space, or the whole stored name if none.

    The test looks for a space in the name without trailing spaces, so 'Tovak  ' keeps its
    padding and a leading space gives the prefix ' '.
    """
    s = _col(name)
    return F.when(F.instr(F.rtrim(s), " ") > 0, F.left(s, F.instr(s, " "))).otherwise(s)


def job_label(name: ColumnOrName, deptname: ColumnOrName, uniform_space: bool = False) -> Column:
    """``prefix(dept)``: the first word of the name and the department in brackets.

    One-word names get no space before the bracket ('Tovak(Sales)'). With
    ``uniform_space=True`` they are trimmed and get one ('Tovak (Sales)'), matching
    multi-word names. NULL when the name or the department name is NULL.
    """
    s, dept = _col(name), _col(deptname)
    if uniform_space:
        prefix = F.when(F.instr(F.rtrim(s), " ") > 0, F.left(s, F.instr(s, " "))).otherwise(
            F.concat(F.rtrim(s), F.lit(" "))
        )
    else:
        prefix = first_word_prefix(s)
    return F.concat(prefix, F.lit("("), dept, F.lit(")"))
