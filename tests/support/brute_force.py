"""Single-machine reference implementations for computing expected test results."""

import numpy as np

from cinetally import sql_parts
from tests.support.compare import fetch_rows


def load_genome_matrix(data_dir: str) -> tuple[dict[int, int], np.ndarray]:
    """Return the row index of each scored movie and the dense movie-by-tag relevance matrix."""
    cells = fetch_rows(data_dir, f"SELECT * FROM {sql_parts.GENOME_CELLS}")
    movie_index = {
        movie_id: n for n, movie_id in enumerate(sorted({cell[0] for cell in cells}))
    }
    tag_index = {
        tag_id: n for n, tag_id in enumerate(sorted({cell[1] for cell in cells}))
    }
    matrix = np.zeros((len(movie_index), len(tag_index)))
    for movie_id, tag_id, relevance in cells:
        matrix[movie_index[movie_id], tag_index[tag_id]] = relevance
    return movie_index, matrix


def rmse(predicted: object, actual: object) -> float:
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))
