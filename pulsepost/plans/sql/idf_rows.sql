SELECT term, doc_freq, idf FROM idf
