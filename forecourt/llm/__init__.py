"""Text corpus preparation for language-model training. Not used by the rest of the library.

Operators take a DataFrame with a `text` column, plus a `doc_id` if they compare documents. They
return the same rows with result columns added; an input column of the same name is replaced.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
