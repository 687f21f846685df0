"""Text corpus preprocessing for language-model training. Nothing else in the library imports this.

Operators take ``docs`` with the columns ``doc_id`` and ``text``, or ``vectors`` with ``vec_id`` and
``embedding``. Operators that add columns overwrite any of the same name and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
