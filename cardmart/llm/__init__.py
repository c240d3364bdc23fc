"""Text preprocessing for language model training: scoring, filtering, deduplication, sanitization and tokenization.

Nothing else in the library imports this subpackage. Its operators follow these conventions:

- Null text is treated as an empty string unless documented otherwise, and text is processed without truncation.
- An empty input produces an empty result with the usual schema.
- An output column replaces an input column of the same name. Unrelated input columns never affect the result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
