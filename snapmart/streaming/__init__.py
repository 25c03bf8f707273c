"""Tables that Structured Streaming updates incrementally as files arrive.

Data for any date can be redelivered arbitrarily late and must then correct the result, so no
watermark can be set. Without one, Spark's stateful operators would hold the full history on the
executors. These streams store state in tables instead, and each micro-batch processes only its keys.
"""
