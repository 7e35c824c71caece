"""Text preprocessing for language model training: extraction, filtering, masking, counting and mixing.

Nothing else in the library depends on this subpackage. Its operators share three conventions:

- They read only the columns they reference. Adding a column overwrites any existing column with that name, and
  filtering leaves all columns unchanged.
- Null text is treated as an empty string, and text is never truncated.
- Every input row gets its own result, even with duplicate rows or ids, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
