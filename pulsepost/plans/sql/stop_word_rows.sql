SELECT ids, label, filtered_words FROM filt
