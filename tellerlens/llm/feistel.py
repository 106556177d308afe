"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression."""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from tellerlens.llm.common import let

ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    """An alternating Feistel network with a SHA-256 round function; `inverse` runs it backwards.

    The symbols are split into two halves by even and odd position. Each round adds a keyed hash of
    one half to the other, element-wise and modulo each position's radix. Every round is invertible,
    so the network is a bijection on numbers with the same radices.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, domain: str, symbols: Column, radices: Column) -> Column:
        """Apply the permutation to a non-empty integer array. Each `domain` uses a separate key."""
        domain_key = hashlib.sha256(f"{domain}:{self.key}".encode()).hexdigest()
        rounds = list(reversed(range(ROUNDS)) if self.inverse else range(ROUNDS))
        sign = -1 if self.inverse else 1

        def run_network(radix: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                def is_active(position: Column) -> Column:
                    return (position + round_idx) % 2 == 0

                def apply_digest(digest: Column) -> Column:
                    def shift_symbol(symbol: Column, position: Column) -> Column:
                        shift = pmod(xxhash64(digest, position), radix[position])
                        shifted = pmod(symbol + sign * shift, radix[position])
                        return when(is_active(position), shifted).otherwise(symbol)

                    return transform(state, shift_symbol)

                fixed_half = F.filter(
                    state, lambda _, position: ~is_active(position)
                ).cast("array<string>")
                message = concat_ws(
                    ",", lit(domain_key), round_idx, size(state), fixed_half
                )
                return let(sha2(message, 256), apply_digest)

            return aggregate(lit(rounds), symbols.cast("array<long>"), apply_round)

        return let(radices, run_network)
