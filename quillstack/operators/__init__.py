"""DataFrame operators: lazy ``DataFrame -> DataFrame`` steps that compose with
``DataFrame.transform`` and start no Spark job of their own."""
