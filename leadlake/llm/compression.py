"""Text similarity via Zstandard: text compresses best with a dictionary built from similar text."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.schemas import make_struct

COMPRESSION_LEVEL = 6

# Maximum number of characters that a single text contributes to a dictionary.
EXCERPT_CHARS = 4096

# Limit on the total dictionary size, since they are collected to the driver and sent to every task.
MAX_MODEL_BYTES = 128 * 1024**2


def build_dictionaries(sample: DataFrame, size: int) -> dict:
    """Build a raw-content dictionary of at most ``size`` bytes per ``label`` of a bounded sample.

    Excerpts are taken from the middle of each ``text``, which has the least boilerplate.
    """

    def build_dictionary(key: tuple, table: pa.Table) -> pa.Table:
        content = _concat_balanced_excerpts(
            table["text"].cast(pa.binary()).to_pylist(), size
        )
        return pa.table(
            {"label": pa.array(key), "content": pa.array([content], pa.binary())}
        )

    start = F.greatest(F.floor((F.length("text") - EXCERPT_CHARS) / 2), F.lit(0)).cast(
        "int"
    )
    excerpts_df = sample.select(
        "label", F.substring("text", start + 1, EXCERPT_CHARS).alias("text")
    )
    schema = make_struct(label=sample.schema["label"].dataType).add("content", "binary")
    max_labels = MAX_MODEL_BYTES // size
    rows = (
        excerpts_df.groupBy("label")
        .applyInArrow(build_dictionary, schema)
        .take(max_labels + 1)
    )
    if len(rows) > max_labels:
        raise ValueError(
            f"More than {max_labels} labels: choose dictionaries under {size} bytes."
        )
    return {label: bytes(content) for label, content in sorted(rows)}


def _concat_balanced_excerpts(texts: Sequence[bytes], size: int) -> bytes:
    """Concatenate equal-length excerpts from the middle of each text, up to ``size`` bytes.

    Any quota that short texts leave unused is redistributed to the longer ones.
    """
    content = bytearray()
    for i, text in enumerate(sorted(texts, key=lambda text: (len(text), text))):
        excerpt_bytes = min((size - len(content)) // (len(texts) - i), len(text))
        content += text[(len(text) - excerpt_bytes) // 2 :][:excerpt_bytes]
    return bytes(content)


def make_compressed_size_fn(
    dictionaries: Sequence[bytes], block_bytes: int
) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that computes compressed sizes: a row per text, a column per dictionary.

    Texts are compressed in independent blocks. In one long frame, the compressor would increasingly
    match against the text's own earlier content instead of the dictionary.
    """
    compressors = [_build_compressor(content, block_bytes) for content in dictionaries]

    def compute_sizes(texts: pa.Array) -> np.ndarray:
        sizes = np.zeros((len(texts), len(compressors)), np.int64)
        for row, text in enumerate(texts):
            data = memoryview(text.as_buffer())
            blocks = [
                data[i : i + block_bytes] for i in range(0, len(data), block_bytes)
            ]
            for column, compressor in enumerate(compressors):
                sizes[row, column] = sum(
                    len(compressor.compress(block)) for block in blocks
                )
        return sizes

    return compute_sizes


def _build_compressor(content: bytes, block_bytes: int) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=block_bytes,
        dict_size=len(content),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
