"""Casts that keep a value exactly or give null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def exact_cast(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """``value`` of type ``source`` as ``target``; null if it can't be read as one.

    Numbers may be stored as text and whole numbers with a decimal point
    (``"12"``, ``12.0``); 12.5 is no whole number.  Text targets keep text as it is.
    """
    if source == target:
        return value
    if isinstance(target, T.IntegralType):
        if isinstance(source, T.IntegralType):
            return value.try_cast(target)
        exact = value.try_cast(T.DecimalType(38, 10))
        return F.when(exact == F.floor(exact), exact.try_cast(target))
    if isinstance(target, (T.FractionalType, T.DecimalType)) and isinstance(source, T.StringType):
        return F.when(value.rlike(NUMBER), value.try_cast(target))
    return value.try_cast(target)


def as_text(kind: T.DataType) -> T.DataType:
    """The same nesting with all values as text."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, as_text(f.dataType)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(as_text(kind.elementType))
    return T.StringType()


def from_text(value: Column, kind: T.DataType) -> Column:
    """A value of type ``as_text(kind)`` as ``kind``, each of its parts cast exactly."""
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[from_text(value[f.name], f.dataType).alias(f.name) for f in kind]))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda element: from_text(element, kind.elementType))
    return exact_cast(value, T.StringType(), kind)
