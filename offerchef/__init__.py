"""offerchef: personalised recipe generation from retail offer allocations, on Spark.

For each market (``opco``) and day the library joins every customer's offers to the
article hierarchy and article catalogue, optionally keeps only food departments,
gathers the product names into a sorted basket, renders the market's prompt and
asks a chat model for a recipe, spreading the calls over the executors. The result
is published as the market's recipe table.

Sub-packages:

* ``sources``   - readers for offer files, raw landed lines, dimension snapshots,
                  and the sinks/catalog helpers that publish tables.
* ``functions`` - native column expressions (zero stripping, list rendering, prompts).
* ``operators`` - DataFrame -> DataFrame building blocks (deliveries, cohort, joins,
                  baskets, prompts, model calls, reply selection).
* ``plans``     - end-to-end jobs and reports composed from the operators.
* ``streaming`` - Structured Streaming versions of ingest, counting and generation.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package travel to the Python workers as code, so that executors
# need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
