"""Statistics over arrays of non-null doubles. Each evaluates to null if the array has too few elements."""


def mean(array: str) -> str:
    """Compute the arithmetic mean."""
    return f"try_divide(aggregate({array}, 0D, (total, value) -> total + value), size({array}))"


def median(array: str) -> str:
    """Compute the median, averaging the two middle values of an even-length array."""
    middle_values = f"slice(sort_array({array}), greatest(1, int((size({array}) + 1) / 2)), 2 - size({array}) % 2)"
    return f"IF(size({array}) = 0, NULL, aggregate({middle_values}, 0D, (a, b) -> a + b) / (2 - size({array}) % 2))"


def deviation(array: str) -> str:
    """Compute the sample standard deviation in one numerically stable pass (Welford's algorithm)."""
    merge = """named_struct('n', seen.n + 1, 'mean', seen.mean + (value - seen.mean) / (seen.n + 1),
                           'squares', seen.squares + pow(value - seen.mean, 2) * seen.n / (seen.n + 1))"""
    initial_state = "named_struct('n', 0D, 'mean', 0D, 'squares', 0D)"
    finish = "IF(seen.n > 1, sqrt(seen.squares / (seen.n - 1)), NULL)"
    return f"aggregate({array}, {initial_state}, (seen, value) -> {merge}, seen -> {finish})"


ARRAY_AGGREGATES = {
    "min": "array_min({})".format,
    "max": "array_max({})".format,
    "mean": mean,
    "median": median,
    "std": deviation,
}
