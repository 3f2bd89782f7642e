"""Arithmetic on factor vectors stored in array columns, always in double precision."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions.kernels import to_matrix


def l2_norm(vector: Column | str) -> Column:
    """Compute the Euclidean norm of a vector."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def l2_norm_in_basis(basis: np.ndarray, vector: Column | str) -> Column:
    """Compute the Euclidean norm of ``vector @ basis``."""

    @F.arrow_udf("double")
    def compute_norms(vectors: pa.Array) -> pa.Array:
        return pa.array(np.linalg.norm(to_matrix(vectors) @ basis, axis=1))

    # Mark as nondeterministic so Spark does not duplicate the UDF into filters on its result;
    # each copy in a task would need its own Python worker.
    return compute_norms.asNondeterministic()(vector)


def divide_vector(vector: Column | str, divisor: str) -> Column:
    """Divide each element by the double column ``divisor``."""
    return F.transform(vector, lambda x: x / F.col(divisor))


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two vector columns."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x.cast("double") * y),
        F.lit(0.0),
        lambda a, b: a + b,
    )


def euclidean_distance(left: str, right: str) -> Column:
    """Compute the Euclidean distance between two vector columns."""
    return l2_norm(F.zip_with(left, right, lambda x, y: x.cast("double") - y))
