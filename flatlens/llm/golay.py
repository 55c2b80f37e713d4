"""Fuzzy hashing of 23-bit words with the perfect binary Golay code.

Every word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word and its
23 one-bit neighbours gives one or six codewords. Two words within Hamming distance 2 share such a
neighbour, and therefore a codeword. See Berkovich and El-Qawasmeh, "Reversing the
Error-Correction Scheme for a Fault-Tolerant Indexing" (2000).
"""

from functools import cache
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatlens.sources.tables import create_local_dataframe

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101

# Sentinel syndrome for null words. It matches no row in the correction table.
_NO_SYNDROME = -1


def syndrome(word: int) -> int:
    """Return ``word`` modulo the generator polynomial, which is 0 for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        if word >> (shift + _CHECK_BITS) & 1:
            word ^= _GENERATOR_POLYNOMIAL << shift
    return word


@cache
def corrections() -> dict[int, set[int]]:
    """Map each syndrome to the XOR masks that turn a word's top 12 bits into codeword indices."""
    bit_masks = [1 << pos for pos in range(WORD_BITS)]
    errors = (
        sum(error_bits)
        for weight in range(4)
        for error_bits in combinations(bit_masks, weight)
    )
    error_by_syndrome = {syndrome(error): error for error in errors}
    flip_syndromes = {flip: syndrome(flip) for flip in (0, *bit_masks)}
    return {
        word_syndrome: {
            (flip ^ error_by_syndrome[word_syndrome ^ delta]) >> _CHECK_BITS
            for flip, delta in flip_syndromes.items()
        }
        for word_syndrome in error_by_syndrome
    }


def explode_codeword_indices(df: DataFrame, word: Column, output_col: str) -> DataFrame:
    """Explode each row into one row per codeword near ``word``, with its index in ``output_col``."""
    lookup_rows = [
        (word_syndrome, mask)
        for word_syndrome, masks in corrections().items()
        for mask in masks
    ]
    lookup = create_local_dataframe(
        df.sparkSession, lookup_rows, StructType.fromDDL("_syndrome int, _flip long")
    )
    bit_syndromes = (
        F.getbit("_word", F.lit(pos)) * syndrome(1 << pos) for pos in range(WORD_BITS)
    )
    remainder = F.lit(0)
    for bit_syndrome in bit_syndromes:
        remainder = remainder.bitwiseXOR(bit_syndrome)
    # With a nullable join key, Spark adds a filter that re-evaluates ``word`` for every bit.
    join_key = F.coalesce(remainder, F.lit(_NO_SYNDROME))
    with_syndrome = df.withColumn("_word", word).withColumn("_syndrome", join_key)
    index = F.shiftright("_word", _CHECK_BITS).bitwiseXOR(F.col("_flip"))
    # The lookup table always has 10,903 rows, so it is safe to broadcast.
    decoded = with_syndrome.join(F.broadcast(lookup), "_syndrome")
    return decoded.select(*df.columns, index.alias(output_col))
