"""Preparing text corpora for training language models.

Each module holds one operator over a table of texts: finding licence texts,
filtering web captures by dated domain lists, removing repeated passages,
writing token files, formatting chats, scoring quality, finding benchmark
leaks, grouping near duplicates, naming languages and packing documents into
training sequences. ``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python workers with their code, so the workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
