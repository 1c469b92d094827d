"""Jobs: compositions of sources and operators that read the staged tables
or recorded frames of a data folder, write their tables and return a result.

Every job takes ``(spark, data_dir)``; outputs go to fresh folders under the
work folder (see ``tickframe.workspace``)."""
