"""keyedflow: keyed event analytics on Spark tables and streams.

Composable ``DataFrame -> DataFrame`` functions for ingesting delimited event
lines, aggregating over tumbling, sliding and count windows, joining streams
within a window, handling watermarks and late data, and keeping running per-key
state that can expire and survives a restart.
"""

import sys

from pyspark import cloudpickle

# Python functions that run on executors (grouped pandas functions, stateful
# stream steps) are shipped by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
